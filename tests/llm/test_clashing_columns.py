"""Documents that carry columns with the names that the operators use themselves."""

from nextblock.llm.near import drop_near_duplicates


def test_dropping_near_duplicates_keeps_all_columns(spark):
    text = "a text made up for this test with more than enough words in it"
    rows = [(1, text, "p", "q", "r"), (2, text, "p", "q", "r"), (3, text[::-1], "p", "q", "r"), (3, "another one", "p", "q", "r"), (3, "another one", "p", "q", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _listed string, name_a string, name_b string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == sorted({rows[0], rows[2], rows[3]})
