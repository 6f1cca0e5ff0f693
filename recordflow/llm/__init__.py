"""Operators that prepare document collections as training data for language models.

Each module holds one operator, which takes DataFrames and returns a DataFrame;
``queries`` applies them to a folder of tables. Unless a module says otherwise:

* a null text counts as an empty one, and a null id stays null;
* every input row gives its own result rows, repeated rows included;
* an empty table gives an empty result of the same columns;
* further columns of the input are ignored, whatever their names.
"""
