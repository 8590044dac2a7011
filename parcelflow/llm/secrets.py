"""Secrets in texts, told apart by who else holds the same string.

Patterns find assignments of passwords and tokens, access keys, long hexadecimal strings and other
long strings that mix letters and digits. For each found string the whole corpus is asked how many
repositories and owners hold it: an example that many owners copied is harmless, a string that one
owner alone holds looks live. Only strings of the last kind need that evidence to be reported.

NULL and empty texts hold nothing; a NULL owner or repository counts as none. Repeated rows give
repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.spans import count_of, listed, spans
from parcelflow.llm.stored import stored

#: A string held by so many owners is a copied example.
COPIED_BY = 3

_ASSIGNED = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*+[:=]\x20*+["']?"""
PATTERNS = {
    "assign": _ASSIGNED + r"[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "random": r"(?<![A-Za-z0-9+/_=-])(?=[a-zA-Z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+",
}
#: Cheap patterns that every match of the same kind holds.
NEEDS = {"assign": "[:=]", "access": "AKIA", "hex": "[0-9a-f]{24}", "random": "[0-9]"}
BASE_KINDS = ("assign", "access", "hex")


def _secret(kind: str, match: Column) -> Column:
    """The secret itself: what is assigned, or the whole match."""
    return F.regexp_replace(match, "^" + _ASSIGNED, "") if kind == "assign" else match


def _counts(kind: str, match: Column) -> Column:
    if kind == "assign":
        return F.char_length(_secret(kind, match)) >= 6
    if kind == "random":  # also holds both cases, many different characters and no known form
        return match.rlike("[a-z]") & match.rlike("[A-Z]") & ~match.rlike("^AKIA[A-Z0-9]{16,}$") & (F.size(F.array_distinct(F.split(match, ""))) >= 12)
    return F.lit(True)


def find_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source", copied_by: int = COPIED_BY) -> DataFrame:
    """Add ``secrets``: spans by start, then kind, each with the number of ``repositories`` and
    ``owners`` that hold the same string, and ``live``: whether fewer than ``copied_by`` owners do.

    Strings of the kind ``random`` are listed only where they look live and lie outside all other
    spans. ``text`` itself is not returned. A column named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*(spans(whole, kind, pattern, NEEDS[kind], lambda v, _, kind=kind: F.when(_counts(kind, v), 1.0)) for kind, pattern in PATTERNS.items()))
    hashed = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"),
        F.array_position(F.lit(list(PATTERNS)), s["kind"]).alias("order"),
        s["kind"].alias("kind"), s["end"].alias("end"),
        F.sha2(F.when(s["kind"] == "assign", _secret("assign", s["value"])).otherwise(s["value"]), 256).alias("hash"),
    ))
    kept = [c for c in docs.columns if c not in (text, "secrets")]
    # A row is kept in one column, so that its own columns may have any names.
    spotted = stored(docs.select(F.struct(*kept).alias("_row"), F.array_sort(hashed).alias("_found"), F.col(repository).cast("string").alias("_repository"), F.col(owner).cast("string").alias("_owner")), "secrets")
    some = F.size("_found") > 0

    held = spotted.where(some).select("_repository", "_owner", F.explode(F.array_distinct(F.transform("_found", lambda s: s["hash"]))).alias("hash"))
    # Copies collapse to one row per string, owner and repository before anything is counted.
    by_owner = held.distinct().groupBy("hash", "_owner").agg(F.count("_repository").alias("n"))
    holders = by_owner.groupBy("hash").agg(F.sum("n").alias("repositories"), F.count("_owner").alias("owners"))

    # Documents with the same strings get the same answer, so the join goes over distinct lists.
    hashes = F.transform("_found", lambda s: s["hash"])
    listed_once = spotted.where(some).select(F.sha2(F.array_join(hashes, ""), 256).alias("_list"), F.array_distinct(hashes).alias("hashes")).dropDuplicates(["_list"])
    answers = (
        listed_once.select("_list", F.explode("hashes").alias("hash"))
        .join(holders, "hash")
        .groupBy("_list")
        .agg(F.map_from_entries(F.collect_list(F.struct("hash", F.struct("repositories", "owners")))).alias("_holders"))
    )

    def told(s: Column) -> Column:
        by = F.col("_holders")[s["hash"]]
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), by["repositories"].alias("repositories"), by["owners"].alias("owners"), (by["owners"] < copied_by).alias("live"))

    every = F.transform("_found", told)
    apart = F.filter(every, lambda s: (s["kind"] != "random") | (s["live"] & ~F.exists(every, lambda o: (o["kind"] != "random") & (o["start"] < s["end"]) & (s["start"] < o["end"]))))
    with_some = spotted.where(some).withColumn("_list", F.sha2(F.array_join(hashes, ""), 256)).join(answers, "_list").select(F.col("_row").withField("secrets", apart).alias("_row")).select("_row.*")
    without = spotted.where(~some).select("_row.*", F.array().cast(with_some.schema["secrets"].dataType).alias("secrets"))
    return with_some.unionByName(without)


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of those, all spans, and how
    many secrets look live or are copied examples."""
    found = find_secrets(docs.select("doc_id", "text", "source"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )
