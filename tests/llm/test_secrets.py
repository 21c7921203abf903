"""The secret scan. All credentials here are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from rillflow.llm import jobs, secrets
from tests.llm.rows import documents, empty

LEFT_OUT = ("prefixed", "hex32", "password", "access_key")


@pytest.fixture(scope="module")
def model(spark, sf001):
    trained_on = tuple(f for f in secrets.FORMATS if f not in LEFT_OUT)
    return secrets.train_on_corpus(jobs.table(spark, sf001, "documents"), F.col("source"), formats=trained_on)


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_every_assignment_gives_a_candidate(spark):
    texts = ['password = "hunter"', "pwd=correct!horse", "the DB_PASSWORD: swordfish now", 'key "ABCDEFGHQRSTUVWX" end',
             "say qWertYuiop", "plain words only: nothing here", 'token = "a1b2c3d4e5f60718293a"###',
             "x?api_key=abc&sig=0123456789abcdef0", '{"password":"hunter","secret":"swordfish"}', "password=hunter;secret=swordfish",
             "Authorization: Bearer qwerty", "пароль password='пароль'", "secret=YWJjZA=="]
    found = secrets.candidates(_texts(spark, texts)).collect()
    assert sorted((r.doc_id, r.candidate) for r in found) == sorted([
        (0, "hunter"), (1, "correct!horse"), (2, "swordfish"), (3, "ABCDEFGHQRSTUVWX"), (4, "qWertYuiop"),
        (6, "a1b2c3d4e5f60718293a"), (7, "abc"), (7, "0123456789abcdef0"), (8, "hunter"), (8, "swordfish"), (9, "hunter"),
        (9, "swordfish"), (10, "qwerty"), (11, "пароль"), (12, "YWJjZA")])
    assert {r.name for r in found if r.candidate == "hunter"} == {"password"}


def test_formats_left_out_of_training(spark, model):
    found = secrets.made_up_findings(spark, model.known, LEFT_OUT, count=4000, seed=99)
    judged = model.forest.transform(secrets.with_features(found, model.known)).groupBy("label", "prediction").count().collect()
    n = {(r.label, int(r.prediction)): r["count"] for r in judged}
    caught, missed, false = n.get((1, 1), 0), n.get((1, 0), 0), n.get((0, 1), 0)
    assert caught + missed > 1500
    assert caught / (caught + missed) > 0.9 and caught / (caught + false) > 0.9


def test_common_credentials_and_common_false_alarms(spark, model):
    string = "9fK2mQ7xT4vLr8Wz"
    true = [f'password = "{string}"', f"api_key={string}", f"AWS_SECRET_ACCESS_KEY={string * 2}", f"Authorization: Bearer {string}",
            f'{{"client_secret": "{string}"}}', 'token = "a1b2c3d4e5f60718293aa1b2c3d4e5f60718293a"']
    false = ["see commit a1b2c3d4e5f60718293aa1b2c3d4e5f60718293a", 'password = "changeme"', "token = os.environ['TOKEN']",
             "sha256: a1b2c3d4e5f60718293aa1b2c3d4e5f6a1b2c3d4e5f60718293aa1b2c3d4e5f6"]
    got = {r.doc_id for r in secrets.scan_secrets(_texts(spark, true + false), model).where("secret").collect()}
    assert got == set(range(len(true)))


def test_documents_hold_their_tokens(spark, sf001, model):
    docs = jobs.table(spark, sf001, "documents")
    given = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit('token = "([0-9a-f]{40})"'), F.lit(1))).alias("candidate"))
    found = secrets.scan_secrets(docs, model, F.col("source")).where("secret")
    assert given.count() > 5
    assert given.join(found, ["doc_id", "candidate"], "left_anti").count() == 0
    assert found.count() < 1.2 * given.count() + 5


def test_every_document_is_learnt_from(spark, monkeypatch):
    """Words that one document each repeats, and five harmless strings in each of 5,000 documents."""
    letters = F.translate(F.lpad(F.col("id").cast("string"), 4, "0"), "0123456789", "abcdefghij")
    strings = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(4)), lambda i: F.concat(F.lit("Build"), F.col("id") * 5 + i)), " ")
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(
        strings, F.when(F.col("id") % 100 == 0, F.repeat(F.concat(F.lit(" word"), letters), 50)).otherwise("")).alias("text"))
    fit = secrets.fit_forest
    learnt = []
    monkeypatch.setattr(secrets, "fit_forest", lambda labelled, known: learnt.append(labelled) or fit(labelled, known, trees=3))
    model = secrets.train_on_corpus(docs)
    assert len([w for w in model.known.words if w.startswith("word")]) == 50
    assert learnt[0].where("candidate rlike '^Build[0-9]+$' and label = 0").select("candidate").distinct().count() == 25_000


def test_the_forest_learns_from_every_finding(spark, model, monkeypatch):
    """60,000 findings that look alike make one row for each label, with their number as its weight."""
    rows = spark.range(60_000).select(
        F.lit("q7Zr2mXw9LkT4vBn").alias("candidate"), F.lit("password").alias("name"), F.lit("password =").alias("before"),
        F.lit("").alias("after"), F.lit("").alias("path"), (F.col("id") % 3 > 0).cast("int").alias("label"))
    write, written = secrets.materialize, []
    monkeypatch.setattr(secrets, "materialize", lambda df, name: written.append(write(df, name)) or written[-1])
    secrets.fit_forest(rows, model.known, trees=3)
    weights = written[-1].groupBy("label").agg(F.sum("weight").alias("n")).collect()
    assert {r.label: r.n for r in weights} == {0.0: 20_001, 1.0: 40_001}


@pytest.mark.parametrize("unit", ["password", "aé", "A1=", "x"])
def test_time_grows_with_the_length_of_a_word(spark, model, unit):
    took = []
    for length in (100_000, 1_000_000):
        docs = _texts(spark, ['password="' + unit * (length // len(unit)) + '" end'])
        started = time.perf_counter()
        assert secrets.scan_secrets(docs, model).count() >= 0
        secrets.scan_secrets(docs, model).write.format("noop").mode("overwrite").save()
        took.append(time.perf_counter() - started)
    assert took[1] < 15 * took[0] + 5


def test_odd_and_empty_tables_and_single_labels(spark, model):
    assert secrets.scan_secrets(empty(spark), model).count() == 0
    assert secrets.scan_secrets(documents(spark), model, F.col("source")).where("doc_id in (5, 6, 7)").count() == 0
    some = secrets.made_up_findings(spark, model.known, count=200)
    for table in (some.limit(0), some.where("label = 0"), some.where("label = 1")):
        lone = secrets.fit_forest(table, model.known, trees=3)
        assert secrets.scan_secrets(_texts(spark, ["password = q7Zr2mXw9LkT4vBn"]), lone).count() == 1
    untaught = secrets.train_on_corpus(empty(spark))
    assert secrets.scan_secrets(_texts(spark, ["nothing", None, ""]), untaught).count() == 0
