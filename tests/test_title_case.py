import pytest

from casework.functions import title_case_letters, title_case_words

CASES = [
    ("O'HARE", "O'hare", "O'Hare"),
    ("63RD ST", "63rd St", "63Rd St"),
    ("WINSTON-SALEM", "Winston-Salem", "Winston-Salem"),
    ("DR. M.L. KING", "Dr. M.L. King", "Dr. M.L. King"),
    ("O'DELL", "O'dell", "O'Dell"),
    ("71ST ST", "71st St", "71St St"),
    ("ASHBY-MORROW", "Ashby-Morrow", "Ashby-Morrow"),
    ("J.R. PARK", "J.R. Park", "J.R. Park"),
    ("  (NORTH)/SOUTH  ", "  (North)/South  ", "  (North)/South  "),
    ("", "", ""),
    (None, None, None),
]


@pytest.mark.parametrize("text,words,letters", CASES)
def test_title_case(spark, text, words, letters):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(title_case_words("s").alias("w"), title_case_letters("s").alias("l")).first()
    assert (row["w"], row["l"]) == (words, letters)
