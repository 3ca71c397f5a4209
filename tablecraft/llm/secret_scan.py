"""Find credentials in texts and link the parts that belong together.

Some secrets can be told by their form alone: an assignment to a name such as
``password``, an access identifier, a long run of hex digits.  Others can't: a
run of 40 mixed characters may be a secret key or a checksum, a host name is
usually harmless.  Such weak candidates are reported only when a complementary
part stands nearby: access identifier, secret and endpoint of one credential
are found together in configuration files and logs.

Everything runs in SQL functions.  Each text is searched once; what is found,
a few rows per text, is stored before it is linked by a join on (document,
stretch of text, distance).  Matches don't overlap and have a minimal length,
so a stretch of text holds a bounded number of them, however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_dir

#: Kinds that are reported wherever they occur, in the order in which spans of equal start are listed:
#: pattern, its group that holds the secret, and what that must match.  ``assign`` matches values of any length, as a
#: value that is too short to report still ends its match.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, "^.{6}"),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, ""),
    "hex": (r"[0-9a-f]{24,}", 0, ""),
}

#: Weak candidates.  ``key``: runs of exactly 40 characters with a digit, a capital and a small letter.
#: The name before a key may end in ``=``.  ``endpoint``: the address of a service, to its end.
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, "(?=.*[A-Z])(?=.*[a-z]).*[0-9]"),
    "endpoint": (r"(?:https?|s3|postgres|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D\"'<>]{4,}", 0, ""),
}

KINDS = [*STRONG, *WEAK]
_MATCHES = "array<struct<kind:int,nr:int,gap:int,size:int,ok:boolean>>"
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, kind: str, pattern: str, group: int, condition: str) -> Column:
    """All matches in order: how far each begins after the one before, its length, and whether it counts.

    Splitting a text at a pattern gives the stretches between its matches.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.transform(
        F.arrays_zip(whole.alias("whole"), secret.alias("secret"), F.split(text, pattern, -1).alias("gap")),
        lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            i.alias("nr"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("size"),
            m["secret"].rlike(condition).alias("ok"),
        ),
    )
    real = F.filter(found, lambda m: m["size"].isNotNull())  # the last stretch has no match after it
    return F.when(text.rlike(pattern), real.cast(_MATCHES)).otherwise(F.array().cast(_MATCHES))


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """The weak spans with a complementary part at most ``reach`` characters away."""
    kind = {k: i for i, k in enumerate(KINDS)}
    first, last = F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)
    weak = spans.where(F.col("kind") >= len(STRONG)).withColumn("cell", F.explode(F.sequence(first, last))).alias("w")
    # a part that near lies in a cell of the span, or in the one before or after
    parts = spans.where(F.col("kind") < len(STRONG)).withColumn("cell", F.explode(F.sequence(first - 1, last + 1))).alias("p")
    same = F.col("w.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("w.text_hash") == F.col("p.text_hash"))
    close = (F.col("p.start") - F.col("w.end") <= reach) & (F.col("w.start") - F.col("p.end") <= reach)
    complementary = (F.col("w.kind") == kind["endpoint"]) | (F.col("p.kind") == kind["access"])
    on = same & (F.col("w.cell") == F.col("p.cell")) & close & complementary
    return weak.join(parts, on, "left_semi").drop("cell").distinct()


def scan(docs: DataFrame, reach: int = 200) -> DataFrame:
    """All credentials of every row: (doc_id, text_hash, spans) with spans (start, kind, end) in code points.

    Strong kinds need no context.  A weak candidate is reported within
    ``reach`` characters of a complementary part: a key near an access
    identifier, an endpoint near an identifier or a secret.  ``kind`` is the
    place in ``KINDS``; spans are sorted.  A null text counts as empty; a row
    without credentials has an empty list.  Rows that repeat a doc_id are told
    apart by their text.
    """
    checkpoint_dir(docs.sparkSession)  # checkpoint() needs the shared folder to be set
    text = F.coalesce(docs["text"], F.lit(""))
    matches = F.concat(*(_matches(text, kind, *rule) for kind, rule in [*STRONG.items(), *WEAK.items()]))
    found = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), matches.alias("matches")).checkpoint()
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("nr")
    spans = (
        found.where(F.size("matches") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select("doc_id", "text_hash", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .where("ok")
        .select("doc_id", "text_hash", "kind", (F.col("end") - F.col("size")).cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    )
    reported = spans.where(F.col("kind") < len(STRONG)).unionByName(_linked(spans, reach))
    per_text = reported.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")
    )
    same = found["doc_id"].eqNullSafe(F.col("_id")) & (found["text_hash"] == F.col("_hash"))
    return found.join(per_text, same, "left").select(
        "doc_id", "text_hash", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans in their order, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    each = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(each, ",")


def report(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Counts and places of each row's credentials.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the strong spans
    as text) and spans (strong and linked ones as text).
    """
    found = scan(docs, reach)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(STRONG)
    ]
    strong = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def redact(docs: DataFrame, reach: int = 200, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential replaced by ``mask``, the same rows and columns.

    Overlapping spans are masked together.  Where there is an ``n_chars``
    column, it follows the new text.
    """
    found = scan(docs, reach).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")
    )
    found = found.where(F.size("_spans") > 0).dropDuplicates(["_id", "_hash"])
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))  # so that no column name can clash
    text = F.col("row.text")
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    masked = F.aggregate(
        "_spans",
        start,
        lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(acc["done"], text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .otherwise(acc["done"])
            .alias("done"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        ),
        lambda acc: F.concat(acc["done"], text.substr(acc["at"] + 1, F.length(text))),
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    clean = rows.join(found, same, "left").withColumn("_clean", F.when(F.col("_spans").isNull(), text).otherwise(masked))
    new = {"text": F.col("_clean")}
    if "n_chars" in docs.columns:
        changed = F.length("_clean").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("_spans").isNull(), F.col("row.n_chars")).otherwise(changed)
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
