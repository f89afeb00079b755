"""Cleaned descriptions and customer numbers."""

from __future__ import annotations

from tillroll.functions.text import clean_description, customer_id_text


def test_cleaned_texts(spark):
    texts = [" A  B ", "A B", "A\tB", "A \n B", "\tA", None, "", "7.0", ".0", "7.00", "7.0.0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(clean_description("t")).collect()][:7] == ["A B", "A B", "A B", "A B", " A", None, ""]
    assert [r[0] for r in df.select(customer_id_text("t")).collect()][5:] == [None, None, "7", "", "7.00", "7.0"]
