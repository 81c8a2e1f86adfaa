"""Small made-up documents with odd rows."""

DOCS = "doc_id long, text string, lang string, source string, size string"
# An extra column whose name clashes with one that operators add.
ODD = [
    (None, "A text without an id that is long enough to have shingles.", "en", "a", "x"),
    (1, None, None, None, None),
    (2, "", "en", "a", "x"),
    (3, " \t\n ", "en", "b", "x"),
    (4, "word", "en", "b", "x"),
    (5, "word", "en", "b", "x"),
    (6, "one two three four five six seven eight nine ten eleven twelve", "en", None, "x"),
    (6, "one two three four five six seven eight nine ten eleven twelve", "en", None, "x"),
    (7, "lorem ipsum dolor " * 30_000, "la", "c", "x"),
    (8, "漢字 and émigré\u00a0text 😀 with\x1fodd characters", "en", "c", "x"),
]


def odd_documents(spark):
    return spark.createDataFrame(ODD, DOCS)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)
