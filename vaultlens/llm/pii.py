r"""Personal data in texts: wide candidate generators judged by boosted trees.

Strict patterns with number checks (`BASE`) give the spans that always count:
e-mail addresses, IPv4 addresses, payment cards and phone numbers. Wide
generators propose further spans that may overlap these. Gradient-boosted
trees learn from the format and the surroundings of the candidates how
confirmed data of each kind stands out from all other candidates. These are
unlabelled, not wrong: one that scores like most confirmed spans of its kind
in all texts is added.

All work on texts is built-in column expressions; the trees are MLlib's.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultlens.llm.names import free_name
from vaultlens.session import materialize

KINDS = ("email", "ip", "card", "phone")

# A match can only start where a run of its characters starts, or where the
# match before it ended; saying so keeps long runs linear. Possessive
# quantifiers keep long matches off the stack.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[\p{L}\p{N}.-]++",
    "ip": r"(?:\G|(?<![0-9.]))[0-9]{1,3}+(?:(?:\.|\x20?[(\[](?:\.|dot)[)\]]\x20?)[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20\u00A0._/-]{0,3}+[0-9]){13,18}+(?![0-9])",
    "phone": r"(?:\G|(?<![0-9]))\(?+[0-9](?:[\x20()./-]{0,3}+[0-9]){6,18}+",
}
# None of these tells whether a strict pattern fits, as a plus or an at sign would.
FEATURES = ("email", "ip", "card", "surplus", "grouped", "longest", "dots", "opened", "closed", "digit_before", "digit_after")
#: Candidates the trees are fitted on, at most about this many.
TRAINING_CANDIDATES = 20_000
#: Share of left-out confirmed spans that must pass the threshold of their kind.
RECALL = 0.95


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check-digit rule of payment cards, for up to 19 digits."""
    total = F.lit(0)
    for place in range(1, 20):
        digit = F.coalesce(F.when(F.length(digits) >= place, F.substring(digits, -place, 1)).cast("int"), F.lit(0))
        total = total + (digit if place % 2 else 2 * digit - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def _confirmed(kind: Column, found: Column) -> Column:
    """Whether a match also passes its kind's number check, however its numbers are parted."""
    count = F.length(_digits(found))
    found = F.when(kind == "ip", F.regexp_replace(found, r"\x20?[(\[](?:\.|dot)[)\]]\x20?", ".")).otherwise(found)
    return F.when(kind == "ip", found.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|\z)){4}\z")) \
        .when(kind == "card", F.when(count.between(14, 19), _passes_luhn(_digits(found))).otherwise(False)) \
        .when(kind == "phone", count.between(10, 15)).otherwise(True)


def _identity(key: Column, text: Column) -> Column:
    """A row's key with its text's hash: rows that repeat a key, or have none, stay apart."""
    return F.struct(key.alias("id"), F.xxhash64(text).alias("text"))


def candidates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every match of every generator: `key`, `kind`, `base`, `found`, `start`, `end`, `before`, `after`.

    `key` is a struct of the document's key and its text's hash. Offsets are code points, `end` exclusive. `base` tells a confirmed strict
    match (true) from a wide candidate (false); addresses of machines, card numbers and
    strict matches that fail their check are left out. `before` and `after` are up to 12 neighbouring characters.
    """
    texts = documents.select(_identity(F.col(key), F.col(text)).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]|[(\\[]at[)\\]]"))
    entries = []
    for strict, patterns in ((True, BASE), (False, WIDE)):
        for kind, pattern in patterns.items():
            found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
            there = F.col("text").contains("@") if strict and kind == "email" else F.lit(True)
            entries.append(F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.when(there, found).alias("found"),
                                    F.when(there, F.split("text", pattern, -1)).alias("gaps")))
    each = texts.select("key", F.inline(F.array(*entries))).where("size(found) > 0") \
        .select("key", "kind", "strict", "gaps", F.posexplode("found").alias("number", "found"))
    gap, following = F.get("gaps", F.col("number")), F.get("gaps", F.col("number") + 1)
    rows = each.select("key", "kind", "strict", "number", "found", (F.length(gap)).alias("gap"),
                       F.right(gap, F.lit(12)).alias("before"), F.left(following, F.lit(12)).alias("after"))
    order = Window.partitionBy("key", "kind", "strict").orderBy("number")
    # A repeated row brings each of its matches again.
    rows = rows.withColumn("last", F.lag("number").over(order)).where("last IS NULL OR last < number")
    end = F.sum(F.col("gap") + F.length("found")).over(order)
    return rows.select("key", "kind", "strict", "found", "before", "after", end.alias("end")) \
        .where(_confirmed(F.col("kind"), F.col("found")) | (~F.col("strict") & F.col("kind").isin("email", "phone"))) \
        .select("key", "kind", F.col("strict").alias("base"), "found", (F.col("end") - F.length("found")).alias("start"), "end", "before", "after")


def _with_features(rows: DataFrame) -> DataFrame:
    found, count = F.col("found"), lambda pattern: F.regexp_count("found", F.lit(pattern))
    return rows.withColumns({
        **{kind: (F.col("kind") == kind).cast("int") for kind in ("email", "ip", "card")},
        "surplus": F.greatest(count("[0-9]") - 15, F.lit(0)), "grouped": (count("[0-9]++") > 1).cast("int"),
        "longest": F.array_max(F.transform(F.split(found, "[^0-9]"), F.length)), "dots": F.when(F.col("kind").isin("email", "ip"), count(r"\.(?=[\p{L}\p{N}])|[(\[](?:\.|dot)[)\]]")).otherwise(0),
        "opened": F.col("before").rlike(r"(\A|[\s(,:;>+])\z").cast("int"), "closed": F.col("after").rlike(r"\A(\z|[\s),:;.<!?])").cast("int"),
        "digit_before": F.col("before").rlike(r"[0-9]\s?\z").cast("int"), "digit_after": F.col("after").rlike(r"\A\s?[0-9]").cast("int")})


def _overlaps_base(*same: str) -> Column:
    """Whether a row's span overlaps a confirmed strict span with the same values in `same`."""
    place = Window.partitionBy(*same).orderBy("start")
    reach = F.max(F.when(F.col("base"), F.col("end"))).over(place.rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(F.col("base"), F.col("start"))).over(place.rangeBetween(0, Window.unboundedFollowing))
    return F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))


def find_spans(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The selected spans: `key`, `kind`, `base`, `start`, `end`.

    All confirmed strict spans, and the wide candidates that overlap none of
    them and pass the threshold of their kind: the score that `RECALL` of its
    confirmed candidates in the whole table reach. A kind without any confirmed
    candidate gives no example to learn from, so none is added.
    """
    rows = materialize(candidates(documents, key, text).withColumns({"overlaps": _overlaps_base("key"), "confirmed": _overlaps_base("key", "kind")}))
    base = rows.where("base").select("key", "kind", "base", "start", "end")
    wide = rows.where("NOT base")
    total, confirmed, others = wide.agg(F.count("*"), F.count_if("confirmed"), F.count_if(~F.col("overlaps"))).first()
    if not confirmed or not others:
        return base
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    draw = F.pmod(F.xxhash64("key", "start", "kind"), F.lit(1_000_000))
    # Each sort is drawn for itself, so the rarer one is never lost.
    share = F.when(F.col("confirmed"), TRAINING_CANDIDATES / 2 / confirmed).otherwise(TRAINING_CANDIDATES / 2 / (total - confirmed))
    drawn = materialize(_with_features(wide.where(draw < share * 1_000_000))
                        .select("kind", *FEATURES, F.col("confirmed").cast("double").alias("label")).coalesce(4))
    trees = GBTClassifier(maxIter=12, maxDepth=3, seed=5).fit(assembler.transform(drawn))
    judged = trees.transform(assembler.transform(_with_features(wide.where("confirmed OR NOT overlaps")))) \
        .withColumn("score", vector_to_array("probability")[1])
    passes = F.lit(False)
    for row in judged.where("confirmed").groupBy("kind").agg(F.percentile_approx("score", 1 - RECALL).alias("least")).collect():
        passes = passes | ((F.col("kind") == row["kind"]) & (F.col("score") >= row["least"] - 1e-9))
    near = Window.partitionBy("key").orderBy("start")
    # Of added candidates that overlap, the one that starts first stays.
    reach = F.max("end").over(near.rowsBetween(Window.unboundedPreceding, -1))
    added = judged.where(~F.col("overlaps") & passes).withColumn("reach", reach).where("reach IS NULL OR reach <= start")
    return base.union(added.select("key", "kind", "base", "start", "end"))


def _joined(spans: Column) -> Column:
    """`kind:start:end` of each span, by start and then kind, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, counts of strict spans per kind, their digest and all spans.

    A null or empty text has no spans. `spans` lists `kind:start:end`;
    `base_sha256` is the digest of the same list of strict spans only. Rows that
    repeat, or share a key, are each judged by their own text.
    """
    spans = find_spans(documents, key, text)
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    counts = [F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS]
    found = spans.groupBy("key").agg(*counts, _joined(F.collect_list(F.when(F.col("base"), span))).alias("base_spans"),
                                     _joined(F.collect_list(span)).alias("spans"))
    none = F.lit("")
    return documents.select(F.col(key).alias("own"), _identity(F.col(key), F.col(text)).alias("key")).join(found, "key", "left").select(
        F.col("own").alias(key), *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base_spans", none).cast("binary"), 256).alias("base_sha256"), F.coalesce("spans", none).alias("spans"))


def redact(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with every selected span replaced by its kind in brackets, as `[email]`.

    Spans that overlap are replaced together, under the kind of the first.
    All other columns and all texts without personal data stay as they are.
    """
    row, own = free_name(documents, "_key"), free_name(documents, "_cuts")
    near = Window.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(near.rowsBetween(Window.unboundedPreceding, -1))
    runs = find_spans(documents, key, text).withColumn("opens", (F.coalesce(reach, F.lit(0)) <= F.col("start")).cast("int")) \
        .withColumn("run", F.sum("opens").over(near.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = runs.groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind")) \
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias(own)).withColumnRenamed("key", row)
    joined = documents.join(cuts, _identity(documents[key], documents[text]) == F.col(row), "left")
    whole = documents[text]
    last = lambda i: F.coalesce(F.get(own, i - 1)["end"], F.lit(0)).cast("int")
    kept = F.transform(own, lambda s, i: F.concat(F.substring(whole, last(i) + 1, s["start"].cast("int") - last(i)), F.lit("["), s["kind"], F.lit("]")))
    clean = F.concat(F.array_join(kept, ""), F.substring(whole, last(F.size(own)) + 1, F.length(whole)))
    return joined.select(*[F.when(F.col(own).isNull(), whole).otherwise(clean).alias(text) if c == text else documents[f"`{c}`"]
                           for c in documents.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data found in every document."""
    return report_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
