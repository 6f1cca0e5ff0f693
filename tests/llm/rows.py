"""Odd documents for the tests."""

# Made up for the tests: null, empty and blank texts, repeated rows, an id of two texts, near copies, a long text.
LONG = " ".join(f"word{i % 997} and{i % 13}" for i in range(30_000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog and runs far away from here."),
    (1, "The quick brown fox jumps over the lazy dog and runs far away from here."),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "Écrit à zoe@example.org, +1 (555) 123-4567 or 10.0.0.1; 😀 4111 1111 1111 1111."),
    (6, LONG),
    (7, f"{PASSAGE} one two three"),
    (8, f"zero {PASSAGE.replace('shared30', 'other')} four"),
    (9, "x"),
    (9, "a different text with the same id <|endoftext|> \0 '"),
    (None, f"no id {PASSAGE}"),
]
