"""Rows made up for the tests: nulls, empty and blank texts, odd white space, a repeated row and a long text."""

ODD_ROWS = [
    (1, None, "a"), (2, "", "a"), (None, "No id here.", None), (4, " \n\t\r\n ", "b"), (5, "x\x85y\xa0z　w\x1fv", "b"),
    (6, "Same row twice", "a"), (6, "Same row twice", "a"),
    (7, "It's 25% of na\xefve 漢字 \U0001f642\U000332fd't <|endoftext|>  end ", None),
    (8, "word " * 30_000 + "end", "long"),
]
