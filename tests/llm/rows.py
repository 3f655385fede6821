"""Small tables for the text operators.  All texts are made up for the tests."""

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, id string, rank string, lines string, mix string, language string"


def documents(spark, texts, source="web", lang=None):
    """Documents 0, 1, ... with extra columns whose names operators also use."""
    rows = [(i, t, source, lang, len(t or ""), "x", "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(start, count):
    """``count`` different words from number ``start`` on."""
    return " ".join(f"w{i}" for i in range(start, start + count))


ODD = [None, "", " ", "\n\n", "\t\x0b", "é", "one", "A b", "日本語 テスト　x", "🎉 12 ½", "a\x00b \x01c", "x" * 5000, "y " * 3000,
       "  two  spaces \n and\r\nlines ", "<|endoftext|> a<|endoftext|>", "it's 'll we'll  'S"]
