"""Personal data: fixed patterns, and identifiers learned from their context.

Addresses, card and phone numbers have shapes of their own. Other identifiers
(tokens, keys, account numbers) are known by what stands before them, such as
`token = "` or `passport number`. The words before identifiers that are certain
by their shape are the first patterns. Spark scores each pattern by how many of
its different instances are trusted, then trusts what good patterns hold, and so
on for a few rounds. Patterns that end up with a high score reveal
identifiers whose shape says nothing."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.components import saved
from slopewise.llm.corpus import per_text, read_documents
from slopewise.llm.textarrays import Texts

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: A whole run of the characters of identifiers that holds a digit. It never steps back, so long runs take no longer.
VALUE = re.compile(r"(?<![A-Za-z0-9_+/.@-])[A-Za-z_+/.@-]*+[0-9][A-Za-z0-9_+/.@-]*+={0,2}")
EDGE = "_+/.@-"
SHORTEST = 6
#: What stands before a value: a label with a mark such as `:` or `="`, or one or two plain words.
BEFORE = re.compile(r"(?:(?<![A-Za-z])([A-Za-z]{1,30})\s{1,2})?(?<![A-Za-z_])([A-Za-z][A-Za-z_]{1,29})(\s{0,2}[:=#]?\s{0,2}[\"'`(]?)$")
REACH = 70
#: Values that are identifiers by shape alone: long hexadecimal strings with letters and digits.
CERTAIN = re.compile(r"(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}")


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ outwards."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def ips(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in IP.finditer(text) if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]


def cards(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d)]


def phones(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]


def values_in_context(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Possible identifiers with the pattern before each; `seed` marks those that are certain, `new` those not in `known`."""
    found, at = [], 0
    places = [(a, b, False) for a, _, b in known]
    for m in VALUE.finditer(text):
        start, end = m.end() - len(m[0].lstrip(EDGE)), m.start() + len(m[0].rstrip(EDGE))
        while at < len(known) and known[at][2] <= start:
            at += 1
        if end - start >= SHORTEST and (at == len(known) or known[at][0] >= end):
            places.append((start, end, True))
    for start, end, new in places:
        before = BEFORE.search(text[max(0, start - REACH) : start])
        value = text[start:end]
        certain = not new or CERTAIN.fullmatch(value) is not None
        if before or (new and certain):
            first, label, mark = before.groups() if before else (None, "", "")
            # A mark tells enough by itself; plain words count together with the word before them.
            words = label if mark.strip() or not first else f"{first} {label}"
            instance = hashlib.blake2b(value.lower().encode(), digest_size=8).digest()
            context = words.lower() + re.sub(r"\s+", " ", mark)
            found.append({"start": start, "end": end, "context": context, "instance": int.from_bytes(instance, "little", signed=True), "seed": certain, "new": new})
    return found


_VALUE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("context", pa.string()), ("instance", pa.int64()), ("seed", pa.bool_()), ("new", pa.bool_())])
_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])


def fixed_patterns(docs: DataFrame) -> DataFrame:
    """Per document: spans of fixed patterns, and possible identifiers in their contexts for the learned ones."""

    def compute(texts: Texts) -> list:
        telling = (texts.data == ord("@")) | ((texts.data >= 48) & (texts.data <= 57))
        marked = np.concatenate([[0], np.cumsum(telling)])
        some = marked[texts.ends] > marked[texts.starts]
        spans, values, keys = [], [], []
        for use, start, end in zip(some.tolist(), texts.starts.tolist(), texts.ends.tolist(), strict=True):
            if not use:
                spans.append([])
                values.append([])
                keys.append(0)
                continue
            data = texts.data[start:end].tobytes()
            text = data.decode("utf-8", "replace")
            found = sorted((a, kind, b) for kind, search in enumerate((emails, ips, cards, phones)) for a, b in search(text))
            spans.append([{"start": a, "kind": kind, "end": b} for a, kind, b in found])
            values.append(values_in_context(text, found))
            keys.append(int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True) if values[-1] else 0)
        joined = [",".join(f"{KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in own) for own in spans]
        counts = [np.array([sum(s["kind"] == kind for s in own) for own in spans], dtype=np.int64) for kind in range(4)]
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in joined]
        return [*counts, pa.array(digests, pa.string()), pa.array(spans, pa.list_(_SPAN)), pa.array(values, pa.list_(_VALUE)), pa.array(keys, pa.int64())]

    return per_text(
        docs,
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, found array<struct<start:bigint,kind:int,end:bigint>>, "
        "labelled array<struct<start:bigint,end:bigint,context:string,instance:bigint,seed:boolean,new:boolean>>, text_key bigint",
        compute,
    )


def context_scores(values: DataFrame, rounds: int, least_support: int) -> DataFrame:
    """(context, score) from (context, instance, seed): how far a context's instances are trusted.

    Each instance counts once per context, however often it occurs. A context
    scores the trusted share of its instances, if enough are trusted at all;
    an instance is trusted as far as the best context it occurs in."""
    edges = saved(values.groupBy("context", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed")))
    trusted = edges.withColumnRenamed("seed", "trust")
    for turn in range(rounds):
        total = F.sum("trust")
        scores = saved(trusted.groupBy("context").agg(F.when(total >= least_support, total / F.count("*")).otherwise(0.0).alias("score")))
        if turn < rounds - 1:
            instances = edges.join(scores, "context").groupBy("instance").agg(F.max(F.greatest("seed", "score")).alias("trust"))
            trusted = edges.select("context", "instance").join(instances, "instance")
    return scores


def personal_data(docs: DataFrame, rounds: int = 3, least_support: int = 3, least_score: float = 0.5) -> DataFrame:
    """Spans of personal data in every document, in code points, end exclusive.

    Fixed patterns always stay. Possible identifiers join them as `secret` where
    they are certain by shape or the words before them score at least
    `least_score`. A null or empty text has no spans. Rows that repeat a
    doc_id come out once each, with the spans of their own text."""
    found = saved(fixed_patterns(docs))
    values = found.select("doc_id", "text_key", F.explode("labelled").alias("v")).select("doc_id", "text_key", "v.*")
    scores = context_scores(values, rounds, least_support).where(F.col("score") >= least_score)
    revealed = values.where("new").join(scores, "context", "left").where("seed or score is not null")
    secret = F.struct("start", F.lit(KINDS.index("secret")).alias("kind"), "end")
    revealed = revealed.groupBy("doc_id", "text_key").agg(F.collect_set(secret).alias("secrets")).withColumnRenamed("doc_id", "of")
    named = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.concat("found", F.coalesce("secrets", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))))
    shown = F.transform(every, lambda s: F.concat_ws(":", F.element_at(named, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")))
    return (
        found.join(revealed.withColumnRenamed("text_key", "of_text"), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text")), "left")
        .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.array_join(shown, ",").alias("spans"), F.coalesce(F.size("secrets"), F.lit(0)).cast("bigint").alias("n_secret"))
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, for masking."""
    return personal_data(read_documents(spark, tables_dir))
