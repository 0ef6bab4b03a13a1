"""Case folding, trimming and item codes at the edges of Unicode and of patterns."""

from pyspark.sql import functions as F

from cooccur.functions.columns import ITEM_CODE_PATTERN, folded
from cooccur.operators.itemsets import split_items


def test_folding_does_not_depend_on_the_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        frame = spark.createDataFrame([("TITLE É ΣΑΣ",)], "line string")
        assert frame.select(folded(F.col("line"))).first()[0] == "title é σας"
    finally:
        locale.setDefault(before)


def test_only_ascii_space_is_trimmed_and_codes_end_at_the_end(spark):
    frame = spark.createDataFrame([(" \tab123456  ",), ("ab123456\n",)], "items string")
    assert frame.select(split_items(F.col("items"))).first()[0] == ["ab123456", " "]
    assert [r[0] for r in frame.select(F.col("items").rlike(ITEM_CODE_PATTERN)).collect()] == [False, False]
