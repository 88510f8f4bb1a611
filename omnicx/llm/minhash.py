"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Documents with equal shingle sets are first folded into one. Each remaining
document is posted under every (coordinate, value) pair of its signature. Two
linked documents share at least `MATCHES` lists, but for about one link in a
million at a similarity of 0.8 and fewer above, so only documents in that many
shared lists are looked at further.

Those are posted where `JOINED` coordinates agree at once, in `JOINS` lists each.
Documents that merely share a passage rarely meet there, while linked ones do,
again but for one link in a million.

A list is never expanded into pairs. Its members are compared with one head,
the document whose lists are longest in all: the most typical of them. Two
members that are linked with each other but not both with the head share
shingles that the head lacks, and the overlap with the head tells how many at
least. They are posted again under those shingles, again without the longest
lists, and compared with the heads of the new lists. In a large group of copies
nearly all links run over a head. After `HEAD_ROUNDS` rounds, where all but `FEW` members of a list are
connected, those few meet the others one by one, so the number of pairs grows
with that of the postings. Other lists get a head again, until none is left.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnicx.llm.frames import built_once, connected_components, id_and_text, map_texts, split_by_numbers, stored

COORDINATES = 24
MATCHES = 9
JOINED = 6
JOINS = 45
HEAD_ROUNDS = 3
FEW = 64
#: Families of postings: pairs that were expanded need no further ones.
EXPANDED, FIRST = 0, 1
CACHED_WORDS = 100_000
#: Text hashed at a time: a worker needs about eight times as much for it.
STEP_BYTES = 4 << 20

_RNG = np.random.default_rng(20190401)
_ODD = _RNG.integers(1, 2**63, JOINS * JOINED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_XOR = _RNG.integers(0, 2**63, JOINS * JOINED, dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, computed once per worker."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _no_words(_: object) -> WordHashes:
    return WordHashes()


def word_hashes() -> WordHashes:
    """The worker's cache, emptied when it has grown large."""
    hashes = built_once(None, _no_words)
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    return hashes


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(words: list[bytes], hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; all words together if there are fewer than `size`."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    if not size:
        return h
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs + h[i:len(h) - size + 1 + i])
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def lowest_hashes(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """The MinHash signatures of non-empty shingle sets, one row each."""
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    flat = np.concatenate(sets)
    return np.stack([np.minimum.reduceat((flat ^ x) * a, starts) for a, x in zip(_ODD[:coordinates], _XOR, strict=False)], 1)


def joined_coordinates(sets: list[np.ndarray]) -> list[np.ndarray | None]:
    """`JOINS` hashes for each set, each of `JOINED` coordinates of its signature; none for an empty set."""
    full = [i for i, s in enumerate(sets) if len(s)]
    joined: list = [None] * len(sets)
    if full:
        low = lowest_hashes([sets[i] for i in full], JOINS * JOINED).reshape(len(full), JOINS, JOINED)
        keys = np.arange(JOINS, dtype=np.uint64)[None, :]
        for i in range(JOINED):
            keys = mixed(keys + low[:, :, i])
        for i, row in zip(full, keys.view(np.int64), strict=True):
            joined[i] = row
    return joined


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, signature) of (doc_id, text); no digest for a text without words."""
    def rows(ids: list, texts: list[bytes]) -> dict[str, pa.Array]:
        hashes = word_hashes()
        sets = [shingle_hashes(t.lower().split(), hashes, shingle_words) for t in texts]
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        signature: list = [None] * len(sets)
        if len(full):
            for i, low in zip(full, lowest_hashes([sets[i] for i in full], COORDINATES).view(np.int64), strict=True):
                signature[i] = low
        return {"doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()), "digest": _digests(sets),
                "signature": pa.array(signature, pa.list_(pa.int64()))}
    return map_texts(docs, "doc_id long, n_shingles long, digest binary, signature array<long>", rows, STEP_BYTES)


def shingle_sets(docs: DataFrame, shingle_words: int, whole: bool = False) -> DataFrame:
    """(doc_id, digest, grams, joined) of (doc_id, text); `joined` are the keys of the lists to meet in, left out if `whole`.

    `grams` holds the hashes of all shingles if `whole`, else their upper 32
    bits: half the data, and enough to compare two sets unless they are very
    long or the decision is close.
    """
    def rows(ids: list, texts: list[bytes]) -> dict[str, pa.Array]:
        hashes = word_hashes()
        sets = [shingle_hashes(t.lower().split(), hashes, shingle_words) for t in texts]
        out = {"doc_id": pa.array(ids, pa.int64()), "digest": _digests(sets)}
        if whole:
            return out | {"grams": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))}
        grams = [np.unique((s >> np.uint64(32)).astype(np.uint32).view(np.int32)) for s in sets]
        return out | {"grams": pa.array(grams, pa.list_(pa.int32())), "joined": pa.array(joined_coordinates(sets), pa.list_(pa.int64()))}
    return map_texts(docs, "doc_id long, digest binary, grams " + ("array<long>" if whole else "array<int>, joined array<long>"), rows, STEP_BYTES)


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())


def short_lists(postings: DataFrame) -> DataFrame:
    """`postings` (family, key, id, weight, component, need) without each document's longest lists, and their heads.

    `need` is how many lists a document shares with any other it may be linked
    with. Lists whose members are connected already are left out.
    """
    lists = postings.groupBy("key").agg(
        F.max(F.struct("weight", "id")).alias("top"), F.count("*").alias("size"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("low < high").select("key", F.col("top.id").alias("head"), "size")
    longest_first = Window.partitionBy("family", "id").orderBy(F.desc("size"), "key")
    return postings.join(lists, "key").withColumn("rank", F.row_number().over(longest_first)).where("rank >= need")


def head_pairs(postings: DataFrame) -> DataFrame:
    """(family, head, id): every member of the short lists with the head of its list."""
    return short_lists(postings).where("id <> head").select("family", "head", "id").distinct()


def next_pairs(postings: DataFrame, percent: int, few_members: int = FEW) -> DataFrame:
    """(family, head, id): documents of the same short list to compare next.

    In a list with at most `few_members` members outside its largest component, those
    meet all others of similar size; in the rest, all members meet the head.
    The shingles of one passage have lists with the same members, of which one
    is enough.
    """
    lists = stored(short_lists(postings).select("family", "key", "head", "id", "n", "component"), "lists")
    parts = lists.groupBy("key", "component").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
    sizes = (parts.groupBy("key").agg(F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("most"), F.sum("members").alias("members"))
             .select("key", "size", "members", F.col("most.component").alias("main"), (F.col("size") - F.col("most.size")).alias("apart")).where("apart > 0"))
    few = sizes.where(F.col("apart") <= few_members).groupBy("size", "members", "main").agg(F.min("key").alias("key"))
    apart = lists.join(few.select("key", "main"), "key").where("component <> main").select("key", "id", "n", "component", "main")
    other = lists.join(few.select("key"), "key").select("key", F.col("id").alias("head"), F.col("n").alias("head_n"), F.col("component").alias("head_component"))
    expanded = (apart.join(other, "key").where("component <> head_component and (head_component = main or id < head)")
                .where(F.least("n", "head_n") * 100 >= F.greatest("n", "head_n") * percent)
                .select(F.lit(EXPANDED).cast("long").alias("family"), F.greatest("id", "head").alias("head"), F.least("id", "head").alias("id")))
    headed = lists.join(sizes.where(F.col("apart") > few_members).select("key"), "key").where("id <> head").select("family", "head", "id")
    return expanded.union(headed).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with sizes, `shared` shingles, whether they are `linked`, and the `rest` that the head lacks."""
    sets = split_by_numbers(sets, sets["id"], pairs.select("id").union(pairs.select("head")))[0]
    head = sets.join(pairs.select(F.col("head").alias("id")).distinct(), "id", "left_semi").select(F.col("id").alias("head"), F.col("n").alias("head_n"), F.col("grams").alias("head_grams"))
    both = (pairs.join(sets, "id").join(head, "head").withColumn("shared", F.size(F.array_intersect("grams", "head_grams"))))
    linked = F.col("shared") * 100 >= (F.col("n") + F.col("head_n") - F.col("shared")) * percent
    return both.select("family", "head", "id", "weight", "n", "head_n", "shared", linked.alias("linked"),
                       F.array_except("grams", "head_grams").alias("rest"))


def _decided(compared: DataFrame, docs: DataFrame, doc_ids: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """`compared` with whole hashes deciding where accidental matches of 32 bits could tip the scales.

    Two sets have about n n' / 2^32 such matches; sixteen times as many are allowed for.
    """
    slack = F.expr(f"(n * head_n) div {1 << 28}")
    distance = F.abs(F.col("shared") * (100 + percent) - (F.col("n") + F.col("head_n")) * percent)
    close = compared.where((slack > 0) & (distance <= slack * (100 + percent))).select("family", "head", "id", "n", "head_n")
    if close.isEmpty():
        return compared
    wanted = doc_ids.join(close.select("id").union(close.select("head")).distinct(), "id", "left_semi").select("id", "doc_id")
    texts = split_by_numbers(docs, docs["doc_id"], wanted.select("doc_id"))[0].join(wanted.select("doc_id"), "doc_id", "left_semi")
    whole = shingle_sets(texts, shingle_words, whole=True).withColumn("id", F.xxhash64("digest"))
    whole = stored(whole.join(wanted, ["id", "doc_id"]).dropDuplicates(["id"]).select("id", "grams"), "whole-sets")
    shared = F.size(F.array_intersect("grams", "head_grams"))
    exact = (close.join(whole, "id").join(whole.select(F.col("id").alias("head"), F.col("grams").alias("head_grams")), "head")
             .select("family", "head", "id", (shared * 100 >= (F.col("n") + F.col("head_n") - shared) * percent).alias("surely")))
    return stored(compared.join(exact, ["family", "head", "id"], "left").withColumn("linked", F.coalesce("surely", "linked")).drop("surely"), "decided")


def _next_postings(compared: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Postings under shingles that the head lacks, for heads whose members aren't all connected yet.

    Unlinked members whose overlap would be enough for a set smaller than the
    head are also posted in one list with the members smaller than the head. The
    smallest of them heads that list, so no such members are left after it.
    """
    compared = compared.where(F.col("family") != EXPANDED)
    labelled = stored(compared.select("family", "head", "id", "n").join(components.withColumnRenamed("node", "id"), "id", "left")
                      .withColumn("component", F.coalesce("component", "id")), "labelled")
    unsettled = (labelled.groupBy("family", "head")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"))
                 .where("low < high").select("family", "head", "least"))
    partner = f"greatest(least, ({percent} * n + 99) div 100)"  # the least size of a set alike enough
    needed = F.expr(f"({percent} * (n + {partner}) + {99 + percent}) div {100 + percent} - shared")
    members = (compared.join(labelled.drop("n").join(unsettled, ["family", "head"]), ["family", "head", "id"]).withColumn("needed", needed)
               .withColumn("small", F.expr("n < head_n or (not linked and needed < 1)"))
               .withColumn("family", F.xxhash64("family", "head")))
    columns = ["family", "id", "n", "weight", "component"]
    by_gram = (members.select(*columns, F.greatest("needed", F.lit(1)).alias("need"), F.explode("rest").alias("gram"))
               .select(*columns, "need", F.xxhash64("family", "gram").alias("key")))
    close = members.groupBy("family").agg(F.max(F.expr("not linked and needed < 1")).alias("close")).where("close").select("family")
    by_size = members.where("small").join(close, "family").select(
        F.xxhash64("family", F.lit("small")).alias("family"), "id", "n", (-F.col("n")).alias("weight"), "component",
        F.lit(1).cast("long").alias("need"), F.xxhash64("family", F.lit("small")).alias("key"))
    return by_gram.union(by_size)


def similar_links(pairs: DataFrame, sets: DataFrame, percent: int, decided: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect all documents of `sets` (id, n, weight, grams) whose sets are `percent` % alike.

    `pairs` (family, head, id) compares the members of the first posting lists with their heads;
    `decided` settles the comparisons that 32-bit shingles leave open.
    """
    found, met = None, pairs.limit(0)
    for step in count(1):
        compared = decided(stored(_compared(pairs, sets, percent), "compared"))
        links = compared.where("linked").select(F.col("id").alias("a"), F.col("head").alias("b"))
        found = links if found is None else found.union(links)
        if compared.where(F.col("family") != EXPANDED).isEmpty():
            return found
        met = met.union(compared.where(F.col("family") == EXPANDED).select("family", "head", "id"))
        pairs = next_pairs(_next_postings(compared, connected_components(found), percent), percent, FEW if step >= HEAD_ROUNDS else 0)
        pairs = stored(pairs.join(met, ["family", "head", "id"], "left_anti"), "pairs")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are runs without ASCII white space, with A-Z in lower case. Two
    documents are linked if their shingle sets are at least `percent` %
    alike; a component holds all documents reachable over links, and its
    smallest id is kept. A text with fewer words than a shingle is one
    shingle. Null, empty and blank texts have no shingles and are linked with
    nothing. Rows that share an id count as one document; a row without an id
    is kept, without a component. Other columns are ignored; an empty table
    gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    signed = stored(signatures(docs, shingle_words), "signatures")
    usable = (signed.where("digest is not null and doc_id is not null")
              .withColumn("id", F.xxhash64("digest")).withColumnRenamed("n_shingles", "n"))
    classes = stored(usable.groupBy("id").agg(F.min(F.struct("doc_id", "n", "signature")).alias("r"))
                     .select("id", "r.*"), "classes")
    postings = classes.select("id", F.posexplode("signature").alias("i", "value")).select(
        "id", F.xxhash64("i", "value").alias("key"))
    lists = postings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    weights = (postings.join(lists, "key").groupBy("id").agg(F.sum("size").alias("weight"), F.count("*").alias("lists"))
               .where(F.col("lists") >= MATCHES).select("id", "weight"))
    partnered = stored(weights.join(classes, "id"), "partnered")
    # Whole sets are needed only of documents that share enough lists with others.
    likely = split_by_numbers(docs, docs["doc_id"], partnered.select("doc_id"))[0]
    compared = shingle_sets(likely.join(partnered.select("doc_id"), "doc_id", "left_semi"), shingle_words)
    sets = stored(compared.withColumn("id", F.xxhash64("digest")).join(partnered.select("id", "doc_id", "n", "weight"), ["id", "doc_id"])
                  .select("id", "n", "weight", "grams", "joined"), "sets")
    pairs = stored(head_pairs(sets.select(F.lit(FIRST).cast("long").alias("family"), F.explode("joined").alias("key"), "id", "weight",
                                          F.col("id").alias("component"), F.lit(1).alias("need"))), "pairs")
    links = similar_links(pairs, sets.drop("joined"), percent, lambda found: _decided(found, docs, partnered, shingle_words, percent))
    a, b = (classes.select(F.col("id").alias(c), F.col("doc_id").alias(f"doc_{c}")) for c in "ab")
    between = links.join(a, "a").join(b, "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))
    copies = (usable.select("id", F.col("doc_id").alias("a"))
              .join(classes.select("id", F.col("doc_id").alias("b")), "id").where("a <> b").select("a", "b"))
    component = connected_components(between.union(copies)).withColumnRenamed("node", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
