import pytest

# Texts made up for the tests: odd rows that every job on documents must take.
ODD = [
    (1, None, "en", "a", None), (2, "", "en", "a", 0), (3, " \n\t ", None, None, 3), (4, "word", "en", "b", 4),
    (5, "word", "en", "b", 4), (6, "a" * 50_000, "de", "c", 50_000), (7, "x y " * 20_000, "de", "c", 80_000),
    (8, "naïve café 12½ <|endoftext|> 漢字   end", "fr", "d", 40),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, ties, a repeated row and columns whose names the jobs
    use themselves."""
    rows = [(*row, "mine", 7, True) for row in [*ODD, ODD[3]]]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, words string, n_words int, kept boolean"
    return spark.createDataFrame(rows, kinds)
