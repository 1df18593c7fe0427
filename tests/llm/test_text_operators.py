"""Operators that look at one text at a time, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import tiktoken
from made_documents import documents, odd_texts, prose
from pyspark.sql import functions as F
from support_data import data_dir

from carelake.llm import bpe, jobs
from carelake.llm.language import LanguageId
from carelake.llm.pseudonyms import pseudonymized
from carelake.llm.secrets import secret_spans, trigram_query
from carelake.llm.toxicity import ToxicityModel


@pytest.fixture(scope="module")
def library():
    ranks = bpe.read_ranks(bpe.rank_path())
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    draw = random.Random(1)
    letters = " \n\t\x0b\x1c\x85​　ab'sтЖ1٣²½%&é́"
    texts = odd_texts() + ["".join(draw.choice(letters) for _ in range(draw.randrange(14))) for _ in range(3000)]
    codec = bpe.ByteBpe(spark, bpe.rank_path())
    rows = (documents(spark, list(enumerate(texts))).select("doc_id", "text", codec.encode("text").alias("ids"))
            .select("text", "ids", codec.decode("ids").alias("back")).collect())
    assert len(rows) == len(texts)
    for text, ids, back in rows:
        assert ids == library.encode_ordinary(text or "")
        assert bytes(back) == (text or "").encode()


def test_long_matches_merge_like_short_ones(library):
    ranks = bpe.read_ranks(bpe.rank_path())
    for text in ("ab" * 5000, "thequickbrownfox" * 300, "é" * 999):
        assert bpe.merge(text.encode(), ranks) == library.encode_ordinary(text)


def test_no_documents_give_no_rows(spark):
    docs = documents(spark, [])
    codec = bpe.ByteBpe(spark, bpe.rank_path())
    assert docs.select(codec.encode("text")).count() == 0
    assert docs.select(secret_spans()("text")).count() == 0
    assert docs.select(pseudonymized("text", "key")).count() == 0


def test_secrets_are_found_where_plain_searches_find_them(spark):
    # Invented credentials.
    hexa, access = "0123456789abcdef" * 2, "AKIA" + "Z9" * 9
    texts = odd_texts() + [
        f"password={hexa}", f'é PassWord = "{hexa}" x', "token: abcde", "secret:abcdef", f"api_key={access} {access}A",
        f"{hexa}{hexa} {hexa[:23]} {hexa[:24]}", "ſecret=abcdefgh", "password=token=abcdef secret=x", "AKIA AKIA12",
        f"api-key={hexa}", "passwd = 'a/b+c=d.e-f_g'", "TOKEN" + " " * 500 + "=" + "q" * 70000]
    plain = {
        "assign": (r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                   r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    rows = documents(spark, list(enumerate(texts))).select("text", secret_spans()("text").alias("spans")).collect()
    found = 0
    for text, spans in rows:
        for kind, (pattern, group, least) in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
            assert [(s.start, s.end) for s in spans if s.kind == kind] == expected, (kind, text)
            found += len(expected)
        assert [s.start for s in spans] == sorted(s.start for s in spans)
    assert found > 12


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == []
    (clause,) = trigram_query("(?i:token|key_?x)=")
    assert set(clause) == {frozenset({b"key", b"eyx", b"yx="}), frozenset({b"key", b"ey_", b"y_x", b"_x="}),
                           frozenset({b"tok", b"oke", b"ken", b"en="})}
    assert trigram_query("abc[0-9]+def") == [[frozenset({b"abc"})], [frozenset({b"def"})]]


def test_languages_of_documents_kept_apart(spark):
    rows = (jobs.document_languages(spark, data_dir("sf0.01"))
            .join(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang"), "doc_id")
            .where("held_out").select("lang", "lang_pred", "score").collect())
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_odd_texts_have_a_language_only_with_letters(spark):
    texts = odd_texts()
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "el gato y el perro", "es"), (3, None, "fr"),
                                      (4, "no label", None)], "doc_id long, text string, lang string")
    docs = documents(spark, list(enumerate(texts)))
    rows = docs.select("text", LanguageId(spark, labelled).predict("text").alias("found")).collect()
    for text, found in rows:
        assert (found.lang == "und") == (not any(c.isalpha() for c in text or "")), text
        assert found.lang in ("und", "en", "es") and 0 <= found.score <= 1
    unlabelled = LanguageId(spark, labelled.where("false"))
    assert {row.found.lang for row in docs.select(unlabelled.predict("text").alias("found")).collect()} == {"und"}


def test_pseudonyms_keep_format_links_and_can_be_undone(spark):
    # Invented people's data; the card number has a right check digit, the second one a wrong one.
    values = ["4041894974608795", "4041-8949-7460-8795", "+1 (988) 555-2485", "42.144.35.254", "1985-02-28", "31/12/1999",
              "078-05-1120", "bosbt.42@mail8.example.com"]
    kept = ["4041894974608796", "1.2.3.999", "31.02.2001", "v 2.0.1", "plain words"]
    texts = odd_texts() + [", ".join(values + kept), "again " + values[0] + " and " + values[7]]
    rows = (documents(spark, list(enumerate(texts))).select("doc_id", "text", pseudonymized("text", "k").alias("made"))
            .select("doc_id", "text", "made.found", F.col("made.text").alias("new"))
            .withColumn("back", pseudonymized("new", "k", back=True).getField("text")).orderBy("doc_id").collect())
    for row in rows:
        assert row.back == row.text
    full, again = rows[-2].new, rows[-1].new
    parts = full.split(", ")
    assert parts[len(values):] == kept
    for old, new in zip(values, parts, strict=False):
        assert old != new and re.sub("[0-9]", "0", re.sub("[a-z]", "a", old)) == re.sub("[0-9]", "0", re.sub("[a-z]", "a", new)) \
            or "." in old and new.count(".") == 3
    assert again == f"again {parts[0]} and {parts[7]}"
    digits = [int(c) for c in parts[0]]
    assert sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert sum(rows[-2].found) == len(values)


def test_cards_next_to_other_numbers_are_replaced(spark):
    # Well-known trial card numbers, in invented surroundings.
    card, grouped = "4111111111111111", "4111 1111 1111 1111"
    around = ["{} 12/27", "{} 123", "no 5 {}", "12 2027 05 {}", "{} 555 123 4567", "{} 27/12/2027", "{} 9th", "7 {} 12-27 123"]
    texts = [text.format(value) for text in around for value in (card, grouped)] + [f"{grouped} 123 5500 0000 0000 0004"]
    made = (documents(spark, list(enumerate(texts))).select("doc_id", "text", pseudonymized("text", "k").alias("made"))
            .select("doc_id", "text", "made.found", F.col("made.text").alias("new"))
            .withColumn("back", pseudonymized("new", "k", back=True).getField("text")).orderBy("doc_id").collect())
    for row in made:
        assert card not in row.new.replace(" ", "") and row.back == row.text, row
        assert row.found.card == 1 + ("5500" in row.text), row
    assert made[0].new.endswith(" 12/27") and made[4].new.startswith("no 5 ")
    assert made[8].found.phone == made[9].found.phone == made[10].found.date == made[11].found.date == 1
    assert "5500 0000 0000 0004" not in made[-1].new


def test_dates_with_slashes_are_read_in_either_order(spark):
    days = spark.range(75240).selectExpr("date_add(date'1900-01-01', cast(id as int)) as day")
    dates = days.selectExpr("date_format(day, 'MM/dd/yyyy') as us", "date_format(day, 'yyyy-MM-dd') as iso", "day(day) as d")
    made = (dates.select("*", pseudonymized("us", "k").alias("made"), pseudonymized("iso", "k").getField("text").alias("same"))
            .select("*", F.col("made.text").alias("new"))
            .withColumn("back", pseudonymized("new", "k", back=True).getField("text")))
    assert made.where("made.found.date <> 1 or back <> us").count() == 0
    assert made.select("new").distinct().count() == made.select("same").distinct().count() == 75240
    late = made.where("d > 12").selectExpr("to_date(new, 'MM/dd/yyyy') = to_date(same) as linked")
    assert late.where("not linked").count() == 0 < late.count()


def test_toxic_documents_kept_apart_are_found(spark):
    store = data_dir("sf0.1")
    labels = spark.read.parquet(store + "/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, store).join(labels, "doc_id").where("held_out").collect()
    hits = sum(row.predicted and row.toxic for row in rows)
    assert hits >= 0.8 * sum(row.toxic for row in rows)
    assert hits >= 0.8 * sum(row.predicted for row in rows)


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, [(i, " ".join(prose(i, 60)) + (" vile scoundrel" if i % 4 == 0 else "")) for i in range(200)]
                     + [(1000 + i, text) for i, text in enumerate(odd_texts())])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None), (9999, 1)],
                                   "doc_id long, toxic int")
    rows = docs.select("doc_id", ToxicityModel(spark, docs, labels).score("text").alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in rows) and len(rows) == 200 + len(odd_texts())
    scores = {row.doc_id: row.score for row in rows}
    assert min(scores[i] for i in range(0, 200, 4)) > max(scores[i] for i in range(200) if i % 4)
    assert {row[0] for row in docs.select(ToxicityModel(spark, docs, labels.where("false")).score("text")).collect()} == {0.0}


def test_digests_of_the_round_trip(spark):
    row = jobs.byte_bpe_round_trip(spark, data_dir("odd")).where("n_tokens = 0").first()
    assert row is None or row.ids_sha256 == row.decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_plans_do_not_show_the_key(spark):
    docs = spark.createDataFrame([("mail a.b@example.org",)], "text string")
    made = docs.select(pseudonymized("text", "a made-up key").alias("made"))
    digest = hashlib.sha256(b"a made-up key").hexdigest()
    execution = made._jdf.queryExecution()
    for plan in (execution.toString(), execution.simpleString(), execution.stringWithStats()):
        assert "sha2" in plan and digest not in plan and "a made-up key" not in plan
    with pytest.raises(ValueError, match="key"):
        pseudonymized("text", "")
