"""Near-duplicate documents by MinHash with tensored bands.

Instead of one collection of long band keys, two collections of short ones are made, and every pair of one from each is
the key of a table. 2 x 8 bands of two hashes give 64 tables of four-hash keys from 32 hashes, where separate bands
would need 256. Documents that share a key are candidates; a link counts only after the full shingle sets
of both texts have been compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.graph import components
from causeway.llm.shingles import distinct, mixed, normal_words, shingle_hashes
from causeway.llm.steps import scan, utf8, written

BANDS = 8
BAND_HASHES = 2
# Leaders that one member is compared with first: those it meets in most tables.
PARTNERS = 4
# Members of a bucket up to which its pairs are listed; larger ones are compared in blocks.
LISTED = 12
BLOCK_SHINGLES = 100_000
# Least share of a similarity that the minimum hashes of two texts must agree in before their sets are compared. Of pairs at a
# similarity of exactly 75 %, which agree in 24 of 32 hashes on average, fewer than one in 10,000 agree in less than 14.
AGREEMENT = 14 / 24
_SLICE = 8192


def lowest_hashes(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of 2 x BANDS x BAND_HASHES hash functions."""
    seeds = np.random.default_rng(4).integers(1, 2**63, (2 * BANDS * BAND_HASHES, 2), np.uint64) | np.uint64(1)
    lowest = np.full(len(seeds), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), _SLICE):
        values = (shingles[None, at : at + _SLICE] ^ seeds[:, :1]) * seeds[:, 1:]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def bands(lowest: np.ndarray) -> list[int]:
    """2 x BANDS signed 64-bit keys, each of BAND_HASHES minimum hashes."""
    keys = np.zeros(2 * BANDS, np.uint64)
    for own in lowest.reshape(2 * BANDS, BAND_HASHES).T:
        keys = mixed(keys ^ own, 1)
    return keys.view(np.int64).tolist()


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, digest of its words, bands and a byte of each minimum hash (null if it has no words)."""

    def rows_of(batches):
        for batch in batches:
            counts, digests, keys, marks = [], [], [], []
            for text in batch["text"]:
                words = normal_words(text)
                own = distinct(shingle_hashes(words))
                counts.append(len(own))
                digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                lowest = lowest_hashes(own)
                keys.append(bands(lowest) if words else None)
                marks.append((lowest >> np.uint64(24)).astype(np.uint8).tobytes() if words else None)
            yield {"doc_id": batch["doc_id"], "n_shingles": counts, "digest": digests, "bands": keys, "marks": marks}

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return scan(texts, rows_of, "doc_id long, n_shingles long, digest binary, bands array<long>, marks binary")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have an intersection of at least ``percent`` % of their union.

    Sets whose sizes alone rule that out aren't compared, nor are those whose minimum hashes hardly agree.
    """
    least = AGREEMENT * 2 * BANDS * BAND_HASHES * percent / 100

    def rows_of(batches):
        for batch in batches:
            sets: dict[bytes, np.ndarray] = {}
            kept = []
            for x, y, *marks in zip(batch["text_a"], batch["text_b"], batch["marks_a"], batch["marks_b"]):
                if None not in marks and np.equal(*(np.frombuffer(m, np.uint8) for m in marks)).sum() < least:
                    kept.append(False)
                    continue
                for text in (x, y):
                    if text not in sets:
                        sets[text] = distinct(shingle_hashes(normal_words(text)))
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                kept.append(100 * common >= percent * (len(sets[x]) + len(sets[y]) - common))
            yield {k: [v for v, ok in zip(batch[k], kept) if ok] for k in ("a", "b")}

    sides = pairs
    for side in "ab":
        named = [F.col(c).alias(f"{c}_{side}") for c in ("text", "n_shingles", "marks")]
        sides = sides.join(texts.select(F.col("node").alias(side), *named), side)
    near = (100 * F.col("n_shingles_a") >= percent * F.col("n_shingles_b")) & (100 * F.col("n_shingles_b") >= percent * F.col("n_shingles_a"))
    return scan(sides.where(F.coalesce(near, F.lit(True))).select("a", "b", "text_a", "text_b", "marks_a", "marks_b"), rows_of, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of ``percent`` % or more; a text
    of fewer words is one shingle, and one without words is linked with nothing. component_id is the smallest
    doc_id reachable by links, and that document is kept. Rows with equal ids count as one document. A row
    without an id takes part in no group: its component_id is null, and it is kept.

    Equal texts stand behind one of them, so a large group of copies costs no more than one text. Each member of a bucket
    is first compared with a leader, which joins most groups cheaply. Then all members of a bucket that are still in different
    groups are compared with each other: in small buckets pair by pair, in large ones block by block.
    """
    sketched = written(sketches(docs), "sketches")
    with_id = sketched.where("doc_id is not null and bands is not null")
    first = with_id.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").alias("node"), "n_shingles", "bands", "marks")).alias("own"))
    first = first.select("digest", "own.*")
    table = F.sequence(F.lit(0), F.lit(BANDS * BANDS - 1))
    keys = F.transform(table, lambda t: F.xxhash64(F.get("bands", (t / BANDS).cast("int")), F.get("bands", t % BANDS + BANDS), t))
    entries = first.select("node", "n_shingles", F.posexplode(keys).alias("table", "key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = written(entries.join(shared, "key"), "buckets")

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), utf8("text").alias("text"))
    # An id with several texts has no size and hashes of its own, so its texts are always compared.
    single = [F.when(F.count("*") == 1, F.min(c)).alias(c) for c in ("n_shingles", "marks")]
    compared = first.groupBy("node").agg(*single).join(buckets.select("node").distinct(), "node", "left_semi")
    texts = written(texts.join(compared, "node"), "candidate-texts")

    named = written(with_id.select("doc_id", "digest").join(first.select("digest", "node"), "digest").select("doc_id", "node").distinct(), "copies")
    repeated = named.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    links = written(named.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b")), "confirmed")

    tested = written(_leader_pairs(buckets, components(links)), "pairs")
    links = links.union(written(confirmed(tested, texts, percent), "confirmed"))
    apart = _apart(buckets, components(links))
    pairs = written(_listed_pairs(apart).join(tested, ["a", "b"], "left_anti"), "pairs")
    links = links.union(written(confirmed(pairs, texts, percent), "confirmed"))
    # A few tables with all bands join most of what is left, so that the others have little to compare.
    few = F.col("table") % (BANDS + 1) == 0
    links = links.union(_block_links(apart.where(few), texts, percent))
    links = links.union(_block_links(_apart(buckets.where(~few), components(links)), texts, percent))
    groups = components(links)

    member = named.join(groups, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    out = sketched.select("doc_id", "n_shingles").join(member, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _leader_pairs(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a < b) of bucket members with their bucket's leader, for each member the few that it meets in most tables.

    In every other table the member with the most company in all tables leads, as a text does from which many others were
    made; in the rest it is any member, another one in each table.
    """
    company = buckets.groupBy("node").agg(F.sum("n").alias("company"))
    placed = buckets.join(company, "node").join(groups, "node", "left").select("key", "table", "node", "company", F.coalesce("component", "node").alias("group"))
    order = F.struct(F.when(F.col("table") % 2 == 0, -F.col("company")).alias("company"), F.xxhash64("node", "key").alias("order"), "node", "group")
    met = placed.join(placed.groupBy("key").agg(F.min(order).alias("leader")), "key").where(F.col("group") != F.col("leader.group"))
    counts = met.groupBy("node", F.col("leader.node").alias("other")).agg(F.count("*").alias("n"))
    ranked = F.sort_array(F.collect_list(F.struct("n", F.xxhash64("other").alias("order"), "other")), asc=False)
    best = counts.groupBy("node").agg(F.slice(ranked, 1, PARTNERS).alias("best"))
    met = best.select("node", F.explode("best.other").alias("other"))
    return met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets with several groups: key, table, n, node, group, inside (the bucket's largest group) and blocks.

    blocks is how many blocks the members on the same side, inside or not, are dealt to.
    """
    placed = buckets.join(groups, "node", "left").select("key", "table", "n", "node", "n_shingles", F.coalesce("component", "node").alias("group"))
    sizes = placed.groupBy("key", "group").agg(F.sum("n_shingles").alias("size"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("groups"))
    placed = placed.join(largest.where("groups > 1").drop("groups"), "key").withColumn("inside", F.col("group") == F.col("main.group"))
    side = F.when(F.col("inside"), F.col("main.size")).otherwise(F.col("size") - F.col("main.size"))
    return written(placed.select("key", "table", "n", "node", "group", "inside", F.ceil(side / BLOCK_SHINGLES).alias("blocks")), "apart")


def _listed_pairs(apart: DataFrame) -> DataFrame:
    """All pairs (a < b) of members of a small bucket that are in different groups."""
    small = apart.where(F.col("n") <= LISTED)
    others = small.select("key", F.col("node").alias("other"), F.col("group").alias("other_group"))
    met = small.where("not inside").join(others, "key").where("group != other_group")
    return met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _block_links(apart: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all linked groups within each large bucket.

    Its members are dealt to blocks. Those outside the largest group are compared with all others, one pair of blocks at a time.
    """
    block = F.struct("key", "inside", F.pmod(F.xxhash64("node"), "blocks").alias("at"))
    members = apart.where(F.col("n") > LISTED).select(block.alias("block"), "node", "group")
    members = members.join(texts.select("node", "text"), "node").groupBy("block").agg(F.collect_list(F.struct("node", "group", "text")).alias("members"))
    members = written(members, "blocks")
    left, right = (members.select(F.col("block.key").alias("key"), F.col("block").alias(side)) for side in ("left", "right"))
    both = left.where("not left.inside").join(right, "key").where("right.inside or left.at <= right.at").select("left", "right")
    for side in ("left", "right"):
        both = both.join(members.select(F.col("block").alias(side), F.col("members").alias(f"{side}_members")), side)

    def rows_of(batches):
        for batch in batches:
            for sides in zip(batch["left_members"], batch["right_members"]):
                links = joining_links(*([(m["node"], m["group"], distinct(shingle_hashes(normal_words(m["text"])))) for m in side] for side in sides), percent)
                yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    return written(scan(both.select("left_members", "right_members"), rows_of, "a long, b long"), "confirmed")


def joining_links(left: list[tuple], right: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links between the texts of two blocks, each a (node, group, shingles); only as many as it takes to join their groups."""
    left, right = ([m for m in side if len(m[2])] for side in (left, right))
    if not left or not right:
        return []
    groups = np.unique([m[1] for m in left + right], return_inverse=True)[1]
    own, others = groups[: len(left)], groups[len(left) :]
    sizes = np.array([len(m[2]) for m in right])
    starts = np.cumsum(sizes) - sizes
    values, at = np.unique(np.concatenate([m[2] for m in right]), return_inverse=True)
    has, links = np.zeros(len(values), np.int32), []
    for i, (node, _, shingles) in enumerate(left):
        if (others == own[i]).all():
            continue
        place = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
        place = place[values[place] == shingles]
        has[place] = 1
        common = np.add.reduceat(has[at], starts)
        has[place] = 0
        for j in np.flatnonzero(100 * common >= percent * (len(shingles) + sizes - common)):
            if others[j] != own[i]:
                links.append((node, right[j][0]))
                groups[groups == others[j]] = own[i]
    return links
