"""Secrets in texts, with a random forest that removes false positives.

Any long unbroken string may be a password, key or token, and so may whatever
is assigned to a credential's name; most are not.
Each candidate is described by its length, by how often its kind of
character changes, by how much of it is dictionary words, by the path it was
found under and by the words next to it.  A random forest trained on
labelled findings then tells secrets from the rest.  All of it is DataFrame
and Spark ML work inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.sources.sinks import saved

# Characters of keys, tokens and encoded bytes.
VALUE = r"[A-Za-z0-9+/_=-]{16,}"
MASK = "[SECRET]"
# The dictionary is so many of the most frequent words found next to candidates.
DICTIONARY_WORDS = 300
# Findings used for training at most, picked by a hash.
TRAINING_FINDINGS = 20_000
LEAST_PROBABILITY = 0.5

NAMES = r"(?i)(token|secret|passw|pwd|credential|api_?-?key|access_?-?key|private_?-?key|auth|bearer)"
# A credential's name up to the value assigned to it, and that value: all between quotes,
# or all up to white space without the punctuation that closes a phrase.
ASSIGNING = NAMES.replace("(token", "(?:token") + r"""[\w.-]{0,40}+["'`]?\]?[ \t]*+(?:={1,3}+>?|:=|:(?!:))[ \t]*+(?:(?:bearer|basic)[ \t]++)?+["']?+"""
ASSIGNED = r"""(?<=")(?!").+?(?<!\\)(?=")|(?<=')(?!').+?(?<!\\)(?=')|[^\s"']\S*(?<![.,;:)\]}>"'])"""
STAND_INS = r"(?i)(example|sample|dummy|placeholder|changeme|your[-_]|xxxx|0000000|1234567)"


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every string that may be a secret, with the three words before it and the one after it.

    These are all long unbroken strings and, whatever their length and signs,
    all values assigned to a credential's name.  Returns ``doc_id, text_hash,
    path, value, before, after``.
    """
    return _long_strings(docs, path).union(_assigned_values(docs, path))


def _assigned_values(docs: DataFrame, path: str) -> DataFrame:
    """Values assigned to a credential's name, but for those that are one long unbroken string."""
    # The text as a row of steps: what stands before an assignment, the assignment, its value.
    step = F.lit(rf"([\s\S]*?)(?:({ASSIGNING})({ASSIGNED})|\z)")
    steps = F.arrays_zip(*(F.regexp_extract_all("text", step, F.lit(i)).alias(c) for i, c in enumerate(("gap", "lead", "value"), 1)))

    def whole(at: Column) -> Column:
        one = F.get("steps", at)
        return F.coalesce(F.concat(one["gap"], one["lead"], one["value"]), F.lit(""))

    one = docs.where(F.col("text").rlike(f"{ASSIGNING}(?:{ASSIGNED})")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col(path).cast("string").alias("path"), steps.alias("steps")
    ).select("doc_id", "text_hash", "path", F.explode(F.transform("steps", lambda s, i: F.struct(
        s["value"].alias("value"),
        F.substring_index(F.regexp_replace(F.concat(whole(i - 1), s["gap"], s["lead"]), r"\s+", " "), " ", -4).alias("before"),
        F.regexp_extract(whole(i + 1), r"^\S*\s+(\S+)", 1).alias("after"),
    ))).alias("one")).select("doc_id", "text_hash", "path", "one.*")
    return one.where((F.col("value") != "") & ~F.col("value").rlike(f"^{VALUE}$"))


def _long_strings(docs: DataFrame, path: str) -> DataFrame:
    words = F.split("text", r"\s+")
    long_words = F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda w: (F.length(w["word"]) >= 16) & w["word"].rlike(VALUE),
    )
    near = docs.where(F.col("text").rlike(VALUE)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col(path).cast("string").alias("path"), words.alias("words"),
        long_words.alias("found"),
    )
    one = near.select("*", F.explode("found").alias("one")).select(
        "doc_id", "text_hash", "path", F.col("one.word").alias("word"),
        F.array_join(F.slice("words", F.greatest(F.col("one.at") - 2, F.lit(1)), F.least(F.col("one.at"), F.lit(3))), " ").alias("before"),
        F.coalesce(F.get("words", F.col("one.at") + 1), F.lit("")).alias("after"),
    )
    split = one.select("*", F.posexplode(F.regexp_extract_all("word", F.lit(f"({VALUE})"))).alias("nth", "value"))
    # What a word holds in front of the value, as in key="value", counts as being before it.
    lead = F.call_function("substring_index", F.col("word"), F.col("value"), F.lit(1))
    return split.select(
        "doc_id", "text_hash", "path", "value", F.concat_ws(" ", "before", lead).alias("before"), "after"
    )


def dictionary(found: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three letters or more that stand next to candidates."""
    each = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"([a-z]{3,})"))).alias("word"))
    top = each.groupBy("word").count().where(~F.col("word").rlike(NAMES)).orderBy(F.col("count").desc(), "word").limit(words)
    return [r["word"] for r in top.collect()]


def described(found: DataFrame, words: list[str]) -> DataFrame:
    """Add what the forest looks at."""
    length = F.length("value").cast("double")
    known = "|".join(sorted(words, key=lambda w: (-len(w), w))) or "(?!)"
    runs = F.regexp_count("value", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))

    def near(column: str, place: int) -> Column:
        return F.coalesce(F.try_element_at(F.regexp_extract_all(F.lower(column), F.lit(r"([\p{L}_-]+|[=:])")), F.lit(place)), F.lit(""))

    safe = found.withColumns({c: F.coalesce(c, F.lit("")) for c in ("path", "before", "after")})
    return safe.withColumns({
        "length": length,
        "changes": (runs - 1) / length,
        "digits": F.regexp_count("value", F.lit("[0-9]")) / length,
        "in_dictionary": 1 - F.length(F.regexp_replace(F.lower("value"), known, "")) / length,
        "path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "path_of_tests": F.col("path").rlike(r"(?i)(test|example|sample|fixture|mock|docs?/)").cast("double"),
        "named": F.col("before").rlike(NAMES).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]>?\s*[\"']?\s*$").cast("double"),
        "stand_in": F.col("value").rlike(STAND_INS).cast("double"),
        "word_before": near("before", -1),
        "word_earlier": near("before", -2),
        "word_after": near("after", 1),
    })


NUMBERS = ["length", "changes", "digits", "in_dictionary", "path_depth", "path_of_tests", "named", "assigned", "stand_in"]
WORDS = ["word_before", "word_earlier", "word_after"]


def starter_findings(found: DataFrame) -> DataFrame:
    """Described candidates whose case is clear, with column ``label``, for use until people have labelled some.

    A mixed string assigned to something with a credential's name is a secret
    (1).  A string without digits, of digits only, or that is a stand-in, is
    none (0), unless it is assigned like a secret and mixes letters with signs.
    All others are left for the forest to judge.
    """
    assigned = (F.col("named") == 1) & (F.col("assigned") == 1)
    mixed = (F.col("digits") > 0.1) & (F.col("digits") < 1) & (F.col("changes") > 0.15)
    wordlike = (F.col("digits") == 0) & ~(assigned & (F.col("changes") > 0.15))
    plain = wordlike | (F.col("digits") == 1) | (F.col("stand_in") == 1)
    return found.withColumn(
        "label", F.when(plain, 0.0).when(mixed & assigned, 1.0)
    ).where("label is not null")


def train(findings: DataFrame, seed: int = 5, rows: int = TRAINING_FINDINGS) -> PipelineModel | None:
    """Random forest on described findings with a ``label`` of 1 (secret) or 0; None if one kind is missing.

    Uses about ``rows`` findings at most, half of each kind where there are enough.
    """
    counts = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    if not (counts.get(0.0) and counts.get(1.0)):
        return None
    place = F.pmod(F.xxhash64("value", "before", "doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, rows / 2 / counts[1.0]).otherwise(rows / 2 / counts[0.0])
    stages = [
        FeatureHasher(inputCols=WORDS, outputCol="near_words", numFeatures=64),
        VectorAssembler(inputCols=[*NUMBERS, "near_words"], outputCol="features"),
        RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed, featureSubsetStrategy="onethird"),
    ]
    return Pipeline(stages=stages).fit(saved(findings.where(place < share).coalesce(4), "labelled-findings"))


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Secrets of every whole text as ``doc_id, text_hash, path, value, before, after, probability``.

    ``findings`` are labelled ones with columns ``doc_id, path, value, before,
    after, label``; without them, :func:`starter_findings` of the texts
    themselves serve.  If these hold only one kind, no forest can be trained,
    and what they call a secret is returned with probability 1.

    Null and empty texts hold no secrets.  A null path or missing neighbour
    counts as empty.  Repeated rows give repeated results; rows without an id
    are searched like any other.
    """
    found = saved(candidates(docs, path), "secret-candidates")
    words = dictionary(found)
    found = described(found, words)
    labelled = starter_findings(found) if findings is None else described(findings, words).withColumn("label", F.col("label").cast("double"))
    model = train(labelled)
    result = ["doc_id", "text_hash", "path", "value", "before", "after"]
    if model is None:
        return labelled.where("label = 1").select(
            *(c if c in labelled.columns else F.xxhash64("value").alias(c) for c in result), F.lit(1.0).alias("probability")
        )
    scored = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return scored.where(F.col("probability") >= LEAST_PROBABILITY).select(*result, "probability")


def mask_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]`` and ``n_chars`` to match.

    All rows and columns stay.  Short secrets are replaced where they stand
    alone, not inside of other words.
    """
    secrets = find_secrets(docs, findings, path).groupBy(F.col("text_hash").alias("__hash")).agg(F.collect_set("value").alias("__secrets"))
    secrets = saved(secrets, "secrets")
    longest_first = F.array_sort("__secrets", lambda a, b: F.length(b) - F.length(a))

    def without(text: Column, secret: Column) -> Column:
        quoted = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
        return F.when(F.length(secret) < 16, F.regexp_replace(text, quoted, F.lit(MASK))).otherwise(F.replace(text, secret, F.lit(MASK)))

    masked = F.aggregate(longest_first, F.col("text"), without)
    joined = docs.join(secrets, F.xxhash64("text") == F.col("__hash"), "left")
    hit = F.col("__secrets").isNotNull()
    columns = {"text": F.when(hit, masked).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(hit, F.length(masked)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(columns).select(*docs.columns)
