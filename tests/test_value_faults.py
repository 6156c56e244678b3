"""Values that depend on the time zone, on the language or on extreme counters."""

from pyspark.sql import functions as F

from botsift.functions import  post_terms


def test_greek_terms_are_lower_cased_as_python_does(spark):
    text = "ΟΔΟΣ ΣΑΣ ΜΑΣ"
    assert spark.range(1).select(post_terms(F.lit(text))).first()[0] == text.lower().split()
