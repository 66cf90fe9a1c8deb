"""Further formats of personal data.  All numbers, dates and addresses here are made up or reserved for examples."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from placelens.llm.pseudonyms import pseudonymize


def replaced(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonymize(df, "k").orderBy("doc_id").collect()]


def test_formats_are_kept_and_values_linked(spark):
    texts = ["2024-03-05T12:00:00Z", "on 2024-03-05.", "03/05/2024", "3/5/2024", "25/12/1985", "+44 20 7946 0958", "+442079460958", "2125550100",
             "(212) 555-0100", "+12125550100", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "2001:db8::1", "2001:0DB8:0:0:0:0:0:1"]
    out = replaced(spark, texts)
    assert not any(a == b for a, b in zip(texts, out))
    assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for k, (a, b) in enumerate(zip(texts, out)) if k not in (3, 12, 13))
    day = out[1][3:13]
    assert out[0] == day + "T12:00:00Z" and out[2] == f"{day[5:7]}/{day[8:]}/{day[:4]}" and int(out[4][:2]) > 12
    assert [int(x) for x in out[3].split("/")] == [int(x) for x in out[2].split("/")]
    assert out[5].replace(" ", "") == out[6] and out[6].startswith("+442")
    assert out[7] == re.sub(r"\D", "", out[8]) == out[9][2:]
    for account in out[10:12]:
        account = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert out[12] == out[13] and re.fullmatch("([0-9a-f]{1,4}:){7}[0-9a-f]{1,4}", out[12])


def test_other_texts_stay(spark):
    texts = ["std::vector a::b 12:30:45", "1/2 and 13/13/2020", "1712345678", "id=2125550100", "AB12 CDEF 0000 1111 2222", "price +5 000", "2001:db8:1:2:3:4::1:2:3:4"]
    assert replaced(spark, texts) == texts


@pytest.mark.parametrize("pattern", ["yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy"])
def test_no_two_dates_share_a_pseudonym(spark, pattern):
    dates = spark.range(0, 73_049, 7).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), pattern).alias("text"))
    new = pseudonymize(dates, "k")
    assert new.distinct().count() == dates.distinct().count() and new.where("text is null").count() == 0
