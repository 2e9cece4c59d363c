"""Language, quality, secrets and page extraction; all texts, keys and pages are made up for the test."""

from __future__ import annotations

import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmetrics.llm.common import is_held_out, read_table
from deskmetrics.llm.html_blocks import read_page
from deskmetrics.llm.html_text import fit_trees, kept_blocks, main_text
from deskmetrics.llm.language_id import language, learn_languages
from deskmetrics.llm.quality import fit_quality, quality_score, text_statistics
from deskmetrics.llm.queries import document_secrets
from deskmetrics.llm.secret_scan import fit_markov, redacted, secret_spans, secrets

ODD = [None, "", "   ", "12 34 !!", "x" * 200_000, "퟿ 🎉 ✓", "漢字かな交じり文"]


def test_languages_of_held_out_texts(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    known = learn_languages(docs.where(~is_held_out()))
    found = docs.where(is_held_out()).select("lang", language(F.col("text"), known).alias("found"))
    assert found.where("lang = found.lang_pred").count() >= 0.98 * found.count()
    odd = [tuple(r[0]) for r in spark.createDataFrame([(x,) for x in ODD], "text string").select(language(F.col("text"), known)).collect()]
    assert odd[:4] == [("und", 0.0)] * 4 and all(0 <= score <= 1 for _, score in odd)
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_languages(nothing) == {}
    assert nothing.select(language(F.col("text"), {})).count() == 0


def test_quality_of_held_out_texts(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents").join(read_table(spark, mid_dir, "labels"), "doc_id")
    docs = docs.withColumn("statistics", text_statistics(F.col("text")))
    model = fit_quality(docs.where(~is_held_out()))
    rows = docs.where(is_held_out()).select("quality", quality_score(F.col("statistics"), model).alias("score")).collect()
    good, poor = ([r["score"] for r in rows if r["quality"] == k] for k in (1, 0))
    assert sum(a > b for a in good for b in poor) >= 0.95 * len(good) * len(poor)
    odd = spark.createDataFrame([(x,) for x in ODD], "text string").select(text_statistics(F.col("text")).alias("statistics"))
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(F.col("statistics"), model)).collect())
    assert fit_quality(docs.where("quality = 1")) is None
    assert {r[0] for r in odd.select(quality_score(F.col("statistics"), None)).collect()} == {0.5}


@pytest.fixture(scope="module")
def ratios(spark, mid_dir):
    return fit_markov(read_table(spark, mid_dir, "documents"))


def test_random_strings_are_told_from_identifiers(ratios):
    draw = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choice(letters) for _ in range(36)) for _ in range(100)]
    assert sum(bool(secret_spans(f"see {key} here", ratios)) for key in keys) >= 95
    for plain in ("the_average_resolution_time_in_hours", "internationalisationsverordnung", "customer-relationship-management-system"):
        assert secret_spans(f"see {plain} here", ratios) == []


def test_unique_identifiers_are_no_secrets(ratios):
    draw = random.Random(12)
    assert not any(secret_spans(f"row {uuid.UUID(int=draw.getrandbits(128))} here", ratios) for _ in range(50))


def test_secrets_between_dots_and_at_signs(ratios):
    draw = random.Random(9)  # all keys and passwords are made up
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda: "".join(draw.choice(letters) for _ in range(40))
    found = dict.fromkeys(("Bearer eyJhbGciOiJIUzI1NiJ9.{}.{}", "SG.{}.{}", "postgres://admin:{}@db.example.com/{}", "https://{}@example.com {}"), 0)
    for text in found:
        for _ in range(50):
            keys = key(), key()
            spans = secret_spans(text.format(*keys), ratios)
            found[text] += sum(any(a <= text.format(*keys).index(k) and text.format(*keys).index(k) + 40 <= b for a, _, b in spans) for k in keys)
    assert min(found.values()) >= 95, found
    for plain in ("{}@example.com", "mailto:{}@mail.example.com", "https://{}.example.com/", "see {}.cdn.example.com.", "postgres://admin:secret@{}.example.com:5432"):
        assert not any(secret_spans(plain.format("q" + key().lower()), ratios) for _ in range(20)), plain


def test_spans_and_redaction(spark, ratios):
    rows = [("é API_KEY: 'abcdefghijkl' x", "assign:2:24"), ("token: secret: abcdefghijklmno", ""), ("AKIAABCDEFGHIJKLMN", "access:0:18"),
            ("password=0123456789abcdef01", "assign:0:27,hex:9:27"), ("deadbeefdeadbeef!", "hex:0:16"), ("deadbeef", ""), (None, ""), ("", "")]
    df = spark.createDataFrame(rows, "text string, want string")
    joined = F.array_join(F.transform(secrets(F.col("text"), ratios), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    for row in df.select("text", "want", joined.alias("got"), redacted(F.col("text"), ratios).alias("clean")).collect():
        assert row["got"] == row["want"], row
        assert (row["clean"] == row["text"]) == (not row["want"])


def test_secret_report_counts_its_spans(spark, mid_dir):
    report = document_secrets(spark, mid_dir).collect()
    assert len(report) == read_table(spark, mid_dir, "documents").count()
    for row in report:
        kinds = [x.split(":")[0] for x in row["spans"].split(",") if x]
        assert [row[f"n_{k}"] for k in ("assign", "access", "hex", "random")] == [kinds.count(k) for k in ("assign", "access", "hex", "random")]
    assert sum(row["n_hex"] for row in report) > 0


def test_main_text_of_pages(spark, small_dir):
    trees = fit_trees(read_table(spark, small_dir, "pages"))
    paragraph = "The station was built in the spring, and trains have stopped there ever since."
    pages = [
        (f"<body><nav><a href=x>Home</a></nav><article><h1>A  station</h1><p>{paragraph}<p><b>R&amp;D</b> grew,\n too.<br>Yes.</article>"
         "<section class=comments><p>Nice read, thank you for this!</p></section><footer>&copy; us</footer>", f"A station {paragraph} R&D grew, too. Yes."),
        ("<p>cut off <b", None), ("", ""), (None, ""), ("<script>var t='</p>';</script><style>p{}</style><!-- x", ""), ("<" * 5000, None),
    ]
    got = spark.createDataFrame(pages, "html string, text string").select("text", main_text(F.col("html"), trees).alias("got")).collect()
    for row in got:
        assert row["text"] is None or row["got"] == row["text"]
    assert fit_trees(spark.createDataFrame([], "page_id long, html string")) is None


def test_no_block_is_kept_in_a_dropped_one():
    assert kept_blocks([-1, 0, 1, 1, 0], np.array([5.0, -3.0, 2.0, -1.0, 1.0])) == [True, False, False, False, True]
    assert kept_blocks([-1, 0, 1], np.array([5.0, -1.0, 2.0])) == [True, True, True]
    assert read_page("<ul><li>a<li>b</ul>c").texts == [None, None, None, "a", None, "b", "c"]
