"""Find credentials in texts; a random forest sorts out the false positives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.text import materialize, whole_text

# Every pattern repeats single characters only, so its time grows with the text's length and no more.
#: Parts the pieces of a text. What assigns a value is a piece of its own.
BETWEEN = r"""[\s"'`,;&?(){}\[\]<>|]+"""
ASSIGNS = "[=:]+"
#: Changes between small letters, capitals and digits.
MIXED = "[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]"
CREDENTIAL_WORDS = "(?i)(token|secret|passw|passphrase|pwd|api.?key|access.?key|auth|credential|private|signature)"
SCHEMES = "(?i)^(bearer|basic)$"
HARMLESS_WORDS = ("(?i)(sha[0-9]|md5|commit|checksum|digest|uuid|revision|hash|etag|build|version|fingerprint|example|sample"
                  "|dummy|placeholder)")
SAMPLE_PATHS = "(?i)(test|example|sample|mock|fixture|docs?/|demo)"
#: What people write where a credential will go, or read one from.
PLACEHOLDERS = ("change", "example", "sample", "dummy", "placeholder", "your", "here", "xxx", "password", "secret", "token",
                "key", "none", "null", "true", "false", "environ", "env", "config", "settings", "get", "test", "todo")
FEATURES = ["length", "transitions", "distinct", "digits", "capitals", "marks", "hex_only", "familiar_pairs", "dictionary",
            "placeholder", "named", "scheme", "assigned", "harmless_before", "harmless_after", "sample_path"]


def candidates(docs: DataFrame, path: Column | None = None, neighbours: int = 4) -> DataFrame:
    """Every string in the whole texts of ``docs`` that may be a credential, with its surroundings.

    White space, quotes, brackets and the like part a text into pieces. Candidates
    are pieces of ASCII characters that are long or mix cases or letters and digits,
    and whatever is assigned to a name such as password or follows an authorization
    scheme, however short or plain. Padding at the end (``=``) is left off.

    Returns doc_id, piece_no (from 0), candidate, name (what it is assigned to, else
    empty), before and after (up to ``neighbours`` pieces on that side) and path
    (default: empty). Null texts have none.
    """
    pieces = F.split(F.regexp_replace(whole_text(), ASSIGNS, " = "), BETWEEN)
    rows = docs.select("doc_id", F.coalesce(path if path is not None else F.lit(""), F.lit("")).alias("path"), pieces.alias("p"))

    def earlier(i: Column, n: int) -> Column:
        return F.when(i >= n, F.get("p", i - n)).otherwise("")

    def possible(piece: Column, i: Column) -> Column:
        size = F.length(piece)
        random = (size >= 6) & ((size >= 16) | piece.rlike(MIXED)) & piece.rlike("^[!-~]+$")
        given = (earlier(i, 1) == "=") & earlier(i, 2).rlike(CREDENTIAL_WORDS)
        return (size >= 2) & (random | ((given | earlier(i, 1).rlike(SCHEMES)) & ~piece.rlike(SCHEMES)))

    places = F.filter(F.transform("p", lambda piece, i: F.when(possible(piece, i), i)), lambda i: i.isNotNull())
    # piece_no counts from 0 and slice from 1. Only the surroundings go with each place, not the whole text.
    around = F.transform(places, lambda i: F.struct(
        i.alias("piece_no"), F.get("p", i).alias("candidate"),
        F.when(earlier(i, 1) == "=", earlier(i, 2)).otherwise("").alias("name"),
        F.array_join(F.slice("p", F.greatest(F.lit(1), i - neighbours + 1), F.least(i, F.lit(neighbours))), " ").alias("before"),
        F.array_join(F.slice("p", i + 2, neighbours), " ").alias("after")))
    return rows.select("doc_id", F.inline(around), "path")


@dataclass
class Vocabulary:
    """The most frequent words of a corpus, and the most frequent pairs of letters in them."""

    words: list[str]
    pairs: list[str]


def learn_vocabulary(docs: DataFrame, words: int = 300, pairs: int = 150) -> Vocabulary:
    """Count the words of 4 to 12 letters (a-z) in ``docs``; an empty table gives an empty vocabulary."""
    found = materialize(docs.select(F.explode(F.regexp_extract_all(F.lower(whole_text()), F.lit("[a-z]{4,12}"), F.lit(0)))
                                    .alias("word")).groupBy("word").count(), "words")

    def top(counts: DataFrame, most: int) -> list[str]:
        return [r[0] for r in counts.orderBy(F.desc("count"), counts.columns[0]).limit(most).collect()]

    starts = F.sequence(F.lit(1), F.length("word") - 1)
    of_words = found.select(F.explode(F.transform(starts, lambda i: F.substring("word", i, 2))).alias("pair"), "count")
    return Vocabulary(top(found, words), top(of_words.groupBy("pair").agg(F.sum("count").alias("count")), pairs))


def with_features(findings: DataFrame, known: Vocabulary) -> DataFrame:
    """Describe each finding in numbers: its length, characters, known words, path and neighbours."""
    c, length = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count(c, F.lit(pattern)) / length

    def covered(words: list[str]) -> Column:
        """The part of the candidate that these words make up."""
        if not words:
            return F.lit(0.0)
        longest_first = "|".join(sorted(words, key=lambda w: (-len(w), w)))
        return 1 - F.length(F.regexp_replace(F.lower(c), longest_first, "")) / length

    def has(text: str, pattern: str) -> Column:
        return F.coalesce(F.col(text), F.lit("")).rlike(pattern).cast("double")

    pairs = F.regexp_count(F.lower(c), F.lit(f"(?=(?:{'|'.join(known.pairs)}))")) / length if known.pairs else F.lit(0.0)
    return findings.withColumns({
        "length": F.log2(length.cast("double")),
        "transitions": share("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"),
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / length,
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "marks": share("[^A-Za-z0-9]"),
        "hex_only": has("candidate", "^([0-9a-f]+|[0-9A-F]+)$"),
        "familiar_pairs": pairs, "dictionary": covered(known.words), "placeholder": covered(list(PLACEHOLDERS)),
        "named": has("name", CREDENTIAL_WORDS), "scheme": has("before", "(?i)(bearer|basic)$"),
        "assigned": (F.coalesce(F.col("name"), F.lit("")) != "").cast("double"),
        "harmless_before": has("before", HARMLESS_WORDS), "harmless_after": has("after", HARMLESS_WORDS),
        "sample_path": has("path", SAMPLE_PATHS)})


# --- labelled findings, all made up for training ---------------------------------------------------------

#: Formats of credentials, from 64 random hex digits (h), 43 random letters and digits (b) and two words (v, w).
FORMATS = {
    "hex40": "substr(h, 1, 40)", "hex32": "substr(h, 1, 32)", "letters_and_digits": "substr(b, 1, 40)",
    "short": "substr(b, 1, 10)", "prefixed": "concat('ghp_', substr(b, 1, 36))", "live_key": "concat('sk_live_', substr(b, 1, 24))",
    "access_key": "concat('AKIA', translate(upper(substr(h, 1, 16)), '013579BDF', 'QRSTUVWXY'))",
    "parts": "concat_ws('.', substr(b, 1, 12), substr(b, 13, 20), substr(b, 33, 10))",
    "password": "concat(initcap(w), substr(translate(h, 'abcdef', '123456'), 1, 4), '!')",
    "passphrase": "concat_ws('-', w, v, substr(h, 1, 2))",
}
#: Where a credential stands ({s}), among ordinary words ({w}),
GIVEN = ('password = "{s}" {w}', "{w} api_key: {s} {w}", '{"user":"{w}","secret":"{s}"}', "AWS_SECRET_ACCESS_KEY={s}",
         "Authorization: Bearer {s}", "{w} token = '{s}';", "https://{w}.org/{w}?access_token={s}&page=2", "DB_PASSWD={s} {w}",
         'client_secret => "{s}"', "private_key: {s}")
#: where the same string is harmless,
HARMLESS = ("fixed in commit {s} {w}", "sha256: {s}", '{w} checksum = "{s}"', "build {s} of {w}", 'etag: "{s}"', "uuid = {s}",
            "{w} revision {s} {w}", "image digest {s}", "{w} {s} {w}", "https://{w}.org/{w}/{s}")
#: and what isn't one although it is given like one.
STAND_INS = ("your-api-key-here", "changeme", "example-token-123", "xxxxxxxxxxxx", "<password>", "os.environ", "getToken",
             "process.env.TOKEN1", "settings.PASSWORD", "None", "config.get", "placeholder", "dummySecret1", "null", "test1234")


def made_up_findings(spark: SparkSession, known: Vocabulary, formats: tuple[str, ...] = tuple(FORMATS), count: int = 12_000,
                     seed: int = 7) -> DataFrame:
    """Findings with a label, from random credentials of these ``formats``.

    Each is put into a line of text that gives it away, into one where it is
    harmless, or into one for a test's file; or something else stands in its place.
    The lines are then searched like any text.
    """
    def pick(values: list[str] | tuple[str, ...], n: int) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.pmod(F.xxhash64(F.lit(seed), F.lit(n), "doc_id"), F.lit(len(values))).cast("int"))

    words = known.words or ["word"]
    rows = spark.range(count).withColumnRenamed("id", "doc_id")
    rows = rows.withColumn("h", F.sha2(F.concat_ws("-", F.lit(seed), "doc_id"), 256)).withColumns({
        "b": F.translate(F.base64(F.unhex("h")), "+/=", "xY"), "v": pick(words, 1), "w": pick(words, 2),
        "kind": F.pmod(F.xxhash64(F.lit(seed), F.lit(3), "doc_id"), F.lit(8))})
    made = F.get(F.array(*[F.expr(FORMATS[f]) for f in formats]),
                 F.pmod(F.xxhash64(F.lit(seed), F.lit(4), "doc_id"), F.lit(len(formats))).cast("int"))
    harmless, stand_in, sample = F.col("kind").isin(4, 5), F.col("kind") == 6, F.col("kind") == 7
    rows = rows.withColumns({
        "value": F.when(stand_in, pick(STAND_INS, 5)).otherwise(made),
        "line": F.when(harmless, pick(HARMLESS, 6)).otherwise(pick(GIVEN, 7)),
        "path": F.when(sample, pick(("tests/data", "examples", "docs/setup"), 8)).otherwise(pick(("src", "lib/app", "", "web"), 9))})
    text = F.replace(F.replace("line", F.lit("{w}"), F.col("v")), F.lit("{s}"), F.col("value"))
    found = candidates(rows.select("doc_id", text.alias("text"), "path"), F.col("path"))
    label = (F.col("kind") < 4).cast("int").alias("label")
    own = F.regexp_replace("value", "[<>]", "")
    return found.join(rows.select("doc_id", own.alias("candidate"), label), ["doc_id", "candidate"])


# --- the forest ------------------------------------------------------------------------------------------------

@dataclass
class SecretModel:
    known: Vocabulary
    forest: PipelineModel


def fit_forest(labelled: DataFrame, known: Vocabulary, trees: int = 40, depth: int = 8, seed: int = 11) -> SecretModel:
    """Train on labelled findings: the columns of :func:`candidates`, label (1: a credential) and, if any, weight.

    All of them are used. Those with the same features are counted first, and the
    forest learns from one row for each with their number as its weight. Findings
    without candidate or label are left out. One plain finding of each label is
    added, so tables with one label, or none, train too.
    """
    columns = ["candidate", "name", "before", "after", "path"]
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    rows = labelled.filter("length(candidate) > 0 and label in (0, 1)").select(
        *columns, F.col("label").cast("double"), weight.cast("double").alias("weight"))
    plain = [("q7Zr2mXw9LkT4vBn", "password", "password =", "", "", 1.0, 1.0), ("changeme", "password", "password =", "", "", 0.0, 1.0)]
    rows = rows.unionByName(labelled.sparkSession.createDataFrame(plain, rows.schema))
    alike = with_features(rows, known).groupBy(*FEATURES, "label", "weight").count()
    # Each tree draws rows by their place, so a fixed order makes the same forest of the same findings.
    counted = materialize(alike.withColumn("weight", F.col("weight") * F.col("count"))
                          .sortWithinPartitions(*FEATURES, "label", "weight"), "secret-features")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight", numTrees=trees, maxDepth=depth,
                                    seed=seed)
    return SecretModel(known, PipelineModel([assembler, forest.fit(assembler.transform(counted))]))


def train_on_corpus(docs: DataFrame, path: Column | None = None, formats: tuple[str, ...] = tuple(FORMATS)) -> SecretModel:
    """Train a forest for a corpus that has no labelled findings of its own.

    All documents give the vocabulary, and as harmless findings all strings that no
    credential's name or scheme stands before. The others are made up
    (:func:`made_up_findings`). In a large corpus the harmless strings outnumber
    those by far; each then weighs less, so that together they count as much.
    """
    known = learn_vocabulary(docs)
    ordinary = materialize(candidates(docs, path).filter(
        ~F.concat_ws(" ", "name", "before").rlike(CREDENTIAL_WORDS + "|(?i)(bearer|basic)")), "harmless-findings")
    made_up = materialize(made_up_findings(docs.sparkSession, known, formats), "made-up-findings")
    weight = min(1.0, made_up.count() / max(1, ordinary.count()))
    return fit_forest(made_up.withColumn("weight", F.lit(1.0)).unionByName(
        ordinary.withColumns({"label": F.lit(0), "weight": F.lit(weight)})), known)


def scan_secrets(docs: DataFrame, model: SecretModel, path: Column | None = None, threshold: float = 0.5) -> DataFrame:
    """Judge every candidate in the whole texts of ``docs``, in one pass.

    Returns one row per candidate: doc_id, piece_no, candidate, probability (that it
    is a credential) and secret (that reaches ``threshold``). Documents without
    candidates, empty and null ones among them, have no rows; repeated rows have
    theirs repeated, and an empty table has none.
    """
    judged = model.forest.transform(with_features(candidates(docs, path), model.known))
    probability = vector_to_array("probability")[1]
    return judged.select("doc_id", "piece_no", "candidate", probability.alias("probability"),
                         (probability >= threshold).alias("secret"))
