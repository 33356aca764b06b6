"""Near-duplicate passages by compact windows.

For one min-hash function, all passages of a text whose smallest shingle hash is at the same place form one compact window: a node of the
Cartesian tree over the hashes. The windows of two functions are joined where they hold the same passages, and both smallest hashes
together are the key. Texts with a common key are candidates, as are most that have a near-duplicate passage in common: several
pairs of functions are tried. The later text is then compared with the stretch of the earlier one around the windows.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causeway.llm.packs import in_order, in_several, key_groups, known_elsewhere, packs, unpacked, with_answers
from causeway.llm.shingles import SHINGLE_WORDS, distinct, mixed, normal_words, run_hashes, shingle_hashes
from causeway.llm.steps import scan, written

WORDS = 50
SIMILARITY = 0.75
JOINS = 7  # pairs of min-hash functions
_SPAN = WORDS - SHINGLE_WORDS + 1  # shingles of the shortest passage
_MARGIN = 2 * _SPAN  # shingles of the source that are compared on each side of its windows
_STRETCH = 1024  # shingles of the source that its windows in one stretch lie in
_PART = 1024  # windows of a frequent key that are compared with as many others at a time
_SLICE = 2**13  # runs whose smallest hashes are looked for at a time
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTORS = np.random.default_rng(6).integers(1, 2**63, (JOINS, 2), np.uint64) | np.uint64(1)


def compact_windows(hashes: np.ndarray, span: int = _SPAN) -> tuple[np.ndarray, np.ndarray]:
    """First run of each compact window, and the place of its smallest hash. The window lasts until the next one begins.

    A run is ``span`` hashes long and named by its first place. Hashes that are equal in their upper bits count as the
    first of them; only zeros count as zero.
    """
    places, low = [np.empty(0, np.int64)], np.uint32(2 * _SLICE - 1)
    upper = np.maximum((hashes >> np.uint64(32)).astype(np.uint32) & ~low, low + np.uint32(1)) * (hashes != 0)
    for at in range(0, len(hashes) - span + 1, _SLICE):
        lowest = upper[at : at + _SLICE + span - 1]
        lowest = lowest | np.arange(len(lowest), dtype=np.uint32)
        reach = 1
        while 2 * reach <= span:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        if span > reach:
            lowest = np.minimum(lowest[: reach - span], lowest[span - reach :])
        places.append((lowest & low).astype(np.int64) + at)
    every = np.concatenate(places)
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return first, every[first]


def joined_windows(hashes: np.ndarray, join: int, span: int = _SPAN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first run and number of runs of each stretch that lies in one compact window of both functions of a pair.

    Runs with a zero are left out.
    """
    (first, place), (other_first, other_place) = (compact_windows(hashes * factor, span) for factor in _FACTORS[join])
    start = distinct(np.concatenate([first, other_first]))
    runs = np.diff(start, append=max(len(hashes) - span + 1, 0))
    own = hashes[place[np.searchsorted(first, start, side="right") - 1]]
    other = hashes[other_place[np.searchsorted(other_first, start, side="right") - 1]]
    inside = own != 0
    return mixed(own + mixed(other, join + 1))[inside], start[inside], runs[inside]


def _windows(text: bytes, sizes: list[int]) -> tuple[np.ndarray, ...]:
    """Joined windows of all texts of a pack: key, document, first run in it, number of runs, pair of functions, hash of the first run."""
    parts, starts, begin, at = [np.empty(0, np.uint64)], [], 0, 0
    for size in sizes:
        words = normal_words(text[at : at + size])
        at += size
        starts.append(begin)
        if len(words) >= WORDS:
            parts += [shingle_hashes(words) | np.uint64(1), np.zeros(1, np.uint64)]
            begin += len(parts[-2]) + 1
    every = np.concatenate(parts)
    whole = run_hashes(every, _SPAN)
    found = []
    for join in range(JOINS):
        key, first, runs = joined_windows(every, join)
        document = np.searchsorted(starts, first, side="right") - 1
        found.append((key, document, first - np.array(starts, np.int64)[document], runs, np.full(len(key), join), whole[first]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _keys(text: bytes, sizes: list[int]) -> np.ndarray:
    return distinct(_windows(text, sizes)[0])


def _shared_windows(groups: int):
    def rows_of(batches):
        for batch in batches:
            for pack, ids, sizes, text, answers in zip(*(batch[k] for k in ("pack", "doc_ids", "sizes", "text", "answers"))):
                keys, document, place, runs, join, whole = _windows(unpacked(text, sizes), sizes)
                single, at = np.unique(keys, return_inverse=True)
                shared = np.flatnonzero((known_elsewhere(single, answers, groups) | in_several(at, document, len(single)))[at])
                # Of equal windows of a document, as in a line repeated many times, one is enough.
                content = mixed(keys[shared] + mixed(whole[shared] + mixed((document[shared] << 32 | runs[shared]).astype(np.uint64))))
                shared = shared[np.unique(content, return_index=True)[1]]
                yield {
                    "key": keys[shared].view(np.int64),
                    "order": in_order(ids)[document[shared]],
                    "pack": np.full(len(shared), pack),
                    "item": document[shared],
                    "place": place[shared],
                    "runs": runs[shared],
                    "join": join[shared],
                }

    return rows_of


def common_passages(own: np.ndarray, source: np.ndarray) -> list[tuple[int, int, float]]:
    """Runs [start, end) of ``own`` shingles that are near-duplicates of a run of ``source``, with their similarity."""
    order = np.argsort(source, kind="stable")
    at = np.minimum(np.searchsorted(source[order], own), len(source) - 1)
    place = np.where(source[order[at]] == own, order[at], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (place >= 0).view(np.int8), [0]]))).reshape(-1, 2).tolist()
    out: list[tuple[int, int, float]] = []

    def close(runs: list[list[int]]) -> None:
        start, end = runs[0][0], runs[-1][1]
        if end - start >= _SPAN:
            seen = place[start:end][place[start:end] >= 0]
            offset = int(np.sort(seen - np.arange(start, end)[place[start:end] >= 0])[len(seen) // 2])
            near = seen[np.abs(seen - offset - (start + end) // 2) <= (end - start) // 2 + 2 * SHINGLE_WORDS]
            if len(near):
                a, b = distinct(own[start:end]), distinct(source[near.min() : near.max() + 1])
                both = np.sort(np.concatenate([a, b]))
                common = np.count_nonzero(both[1:] == both[:-1])
                similarity = float(common / (len(a) + len(b) - common))
                if similarity >= SIMILARITY:
                    out.append((start, end, similarity))
                    return
        if len(runs) > 1:  # without its widest gap
            cut = max(range(1, len(runs)), key=lambda i: runs[i][0] - runs[i - 1][1])
            close(runs[:cut])
            close(runs[cut:])

    joined: list[list[int]] = []
    missing = 0
    for run in edges:
        gap = run[0] - joined[-1][1] if joined else 0
        # A similarity of s needs 2 s / (1 + s) of the shingles in common.
        if joined and (missing + gap) * 2 * SIMILARITY > (1 - SIMILARITY) * (run[1] - joined[0][0] - missing - gap) + 2 * SHINGLE_WORDS:
            close(joined)
            joined, missing, gap = [], 0, 0
        joined.append(run)
        missing += gap
    if joined:
        close(joined)
    return out


def _stretches(met: DataFrame) -> DataFrame:
    """Documents with the stretches of earlier ones that their windows lead to; ``first`` is the window met there."""
    source = (F.col("first.order").alias("source"), F.col("first.pack").alias("source_pack"), F.col("first.item").alias("source_item"))
    pairs = met.groupBy("pack", "item", *source, F.floor(F.col("first.place") / _STRETCH).alias("stretch"))
    own = F.min("place").alias("own_low"), F.max(F.col("place") + F.col("runs") - 1 + WORDS).alias("own_high")
    return written(pairs.agg(F.min("first.place").alias("low"), F.max("first.place").alias("high"), *own), "pairs")


def _candidates(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches of the first document of each key, and of each key the first window and the count n.

    Other sources are looked for where these leave words uncovered.
    """
    firsts = windows.groupBy("key").agg(F.min(F.struct("order", "pack", "item", "place")).alias("first"), F.count("*").alias("n"))
    firsts = written(firsts.where("n > 1"), "firsts")  # apart from the join, so that a frequent key can be split there
    return _stretches(windows.join(firsts, "key").where("first.order < order")), firsts


def _gaps(windows: list[dict], passages: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what the passages found so far leave of each window of a pack, in words from its first; empty if nothing."""
    spans = [[-1, -1]]
    for start, end in sorted((p["item"] << 32 | p["start"], p["item"] << 32 | p["end"]) for p in passages or []):
        if start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    starts, ends = np.array(spans, np.int64).T
    at, runs = np.array([(w["item"] << 32 | w["place"], w["runs"]) for w in windows], np.int64).T
    end = at + runs - 1 + WORDS
    low = np.maximum(ends[np.searchsorted(starts, at, side="right") - 1], at)
    last = np.searchsorted(starts, end) - 1
    return low - at, np.where(ends[last] >= end, np.maximum(starts[last], at), end) - at


def _uncovered(batches):
    """Keys of windows that reach beyond the passages found so far."""
    for batch in batches:
        for windows, passages in zip(batch["windows"], batch["passages"]):
            low, high = _gaps(windows, passages)
            yield {"key": distinct(np.array([w["key"] for w in windows], np.int64)[low < high])}


def _exact_runs(batches):
    """The runs of 50 words in the given windows, each by its hash."""
    for batch in batches:
        for pack, ids, sizes, text, windows in zip(*(batch[k] for k in ("pack", "doc_ids", "sizes", "text", "windows"))):
            text, ends, order = unpacked(text, sizes), np.cumsum(sizes), in_order(ids)
            by_item = defaultdict(list)
            for w in windows:
                by_item[w["item"]].append(np.arange(w["place"], w["place"] + w["runs"]))
            for item, places in by_item.items():
                runs = run_hashes(shingle_hashes(normal_words(text[ends[item] - sizes[item] : ends[item]])), _SPAN)
                places = np.concatenate(places)
                keys, at = np.unique(runs[places], return_index=True)
                same = {"order": order[item], "pack": pack, "item": item}
                yield {"key": keys.view(np.int64), "place": places[at], "runs": np.ones(len(keys), np.int32)} | {k: np.full(len(keys), v) for k, v in same.items()}


def _hidden_repeats(packed: DataFrame, windows: DataFrame, firsts: DataFrame, found: DataFrame) -> DataFrame:
    """Candidates for exact repeats that the first document of a key hides, as one that quotes only a part of the passage.

    Equal passages have the same key for every pair of functions, so the windows of one pair are enough. Where one reaches
    beyond the passages found so far, all runs in windows of its key are compared by their hashes.
    """
    windows = windows.where("join = 0")
    several = windows.join(firsts.where("n > 2").select("key", "first"), "key").where("first.order < order")
    several = several.groupBy("pack").agg(F.collect_list(F.struct("key", "item", "place", "runs")).alias("windows"))
    keys = written(scan(several.join(found, "pack", "left").select("windows", "passages"), _uncovered, "key long").distinct(), "open-keys")
    wanted = windows.join(keys, "key").groupBy("pack").agg(F.collect_list(F.struct("item", "place", "runs")).alias("windows"))
    runs = scan(packed.join(wanted, "pack"), _exact_runs, "key long, order long, pack long, item int, place int, runs int")
    return _candidates(written(runs, "runs"))[0]


def _contents(batches):
    """The given windows with the shingles of all their runs, and what is still open of them."""
    for batch in batches:
        for pack, ids, sizes, text, windows, passages in zip(*(batch[k] for k in ("pack", "doc_ids", "sizes", "text", "windows", "passages"))):
            text, ends, order = unpacked(text, sizes), np.cumsum(sizes), in_order(ids)
            hashes = {i: _short_hashes(text[ends[i] - sizes[i] : ends[i]]) for i in {w["item"] for w in windows}}
            out = {k: [w[k] for w in windows] for k in ("key", "parts", "item", "place", "runs")}
            shingles = [hashes[w["item"]][w["place"] : w["place"] + w["runs"] - 1 + _SPAN].tobytes() for w in windows]
            low, high = _gaps(windows, passages)
            yield out | {"order": order[out["item"]], "pack": [pack] * len(windows), "low": low, "high": high, "shingles": shingles}


def _common_shingles(own: list[np.ndarray], sources: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which source (columns) has which of the shingles in common (rows; the last is for all others), and the rows of each text of ``own``."""
    every = np.concatenate(sources)
    both = np.sort(np.concatenate([distinct(np.concatenate(own)), distinct(every)]))
    common = np.append(both[1:][both[1:] == both[:-1]], np.uint32(0))
    has = np.zeros((len(common), len(sources)), bool)

    def places(shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(common[:-1], shingles)
        return np.where(common[at] == shingles, at, len(common) - 1)

    has[places(every), np.repeat(np.arange(len(sources)), [len(s) for s in sources])] = True
    has[-1] = False
    return has, np.split(places(np.concatenate(own)), np.cumsum([len(t) for t in own])[:-1])


def _may_share(has: np.ndarray, at: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The sources that can have a passage with ``wanted`` shingles in common with a text whose shingles are rows ``at`` of ``has``.

    Such a passage begins and ends with shingles of the source, as are three quarters of those between them.
    """
    known = at < len(has) - 1
    # Repeated shingles count once in a similarity, so where there are some, the share says nothing.
    share = np.float32(SIMILARITY if len(distinct(at[known])) == np.count_nonzero(known) else 0)
    if np.count_nonzero(known) < share * _SPAN or not known[wanted].any():
        return np.empty(0, np.int64)
    enough = has[at[known]].view(np.uint8).sum(axis=0, dtype=np.uint16) >= share * _SPAN
    near = np.flatnonzero(enough)
    near = near[has[np.ix_(at[known & wanted], near)].any(axis=0)]
    inside = has[np.ix_(at, near)]
    excess = np.cumsum(inside - share, axis=0)
    before = np.minimum.accumulate(np.where(inside, excess - (1 - share), np.inf), axis=0)
    return near[(inside[_SPAN - 1 :] & (excess[_SPAN - 1 :] >= before[: len(at) - _SPAN + 1] - 0.01)).any(axis=0)]


def _further_sources(batches):
    """For each open window of a key, the earlier windows that have a passage in common with it which those before them lack."""
    for batch in batches:
        found = []
        for windows in batch["windows"]:
            first_of: dict[bytes, dict] = {}
            for w in sorted((w for w in windows if w["source"]), key=lambda w: (w["order"], w["pack"], w["item"], w["place"])):
                first_of.setdefault(w["shingles"], w)
            sources = list(first_of.values())
            by_text = defaultdict(list)
            for w in windows:
                if w["open"] and sources and w["order"] > sources[0]["order"]:
                    by_text[w["shingles"]].append(w)
            if not by_text:
                continue
            texts, others = ([np.frombuffer(s, "<u4") for s in side] for side in (by_text, first_of))
            has, places = _common_shingles(texts, others)
            for text, same, at in zip(texts, by_text.values(), places):
                covered, last = np.ones(len(text), bool), max(w["order"] for w in same)
                covered[max(min(w["low"] for w in same) - SHINGLE_WORDS + 1, 0) : max(w["high"] for w in same)] = False
                left = _may_share(has, at, ~covered)
                while len(left) and sources[left[0]]["order"] < last:
                    source, left = sources[left[0]], left[1:]
                    passages = common_passages(text, np.frombuffer(source["shingles"], "<u4"))
                    if any(not covered[start:end].all() for start, end, _ in passages):
                        first = {k: source[k] for k in ("order", "pack", "item", "place")}
                        found += [(w["pack"], w["item"], w["place"], w["runs"], first) for w in same if w["order"] > first["order"]]
                        for start, end, _ in passages:
                            covered[start:end] = True
                        left = left[has[np.ix_(at[~covered], left)].any(axis=0)]
        yield dict(zip(("pack", "item", "place", "runs", "first"), zip(*found) if found else [[]] * 5))


def _hidden_copies(packed: DataFrame, windows: DataFrame, firsts: DataFrame, found: DataFrame) -> DataFrame:
    """Candidates for near copies that the first document of a key hides.

    Where a window reaches beyond the passages found so far, it is compared with all earlier windows of its key. Those of a
    frequent key are dealt into parts, and each pair of parts is compared on its own.
    """
    several = windows.join(firsts.where("n > 2"), "key").where(F.struct("order", "pack", "item", "place") != F.col("first"))
    later = several.where("first.order < order").groupBy("pack").agg(F.collect_list(F.struct("key", "item", "place", "runs")).alias("windows"))
    keys = written(scan(later.join(found, "pack", "left").select("windows", "passages"), _uncovered, "key long").distinct(), "open-keys")
    wanted = several.join(keys, "key").withColumn("parts", F.ceil(F.col("n") / _PART).cast("int"))
    wanted = wanted.groupBy("pack").agg(F.collect_list(F.struct("key", "parts", "item", "place", "runs")).alias("windows"))
    schema = "key long, parts int, order long, pack long, item int, place int, runs int, low int, high int, shingles binary"
    rows = scan(packed.join(wanted, "pack").join(found, "pack", "left"), _contents, schema)
    rows = rows.withColumn("open", F.col("low") < F.col("high")).withColumn("part", F.pmod(F.xxhash64("pack", "item", "place"), "parts").cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)

    def copy(own: Column, other: Column, is_source: bool, is_open: Column) -> Column:
        return F.struct(own.alias("own"), other.alias("other"), F.lit(is_source).alias("source"), is_open.alias("open"))

    part = F.col("part")
    as_source = F.transform(every, lambda p: copy(p, part, True, F.col("open") & (p == part)))
    as_own = F.transform(F.filter(every, lambda p: F.col("open") & (p != part)), lambda p: copy(part, p, False, F.lit(True)))
    dealt = rows.withColumn("copy", F.explode(F.concat(as_source, as_own)))
    members = F.struct("order", "pack", "item", "place", "runs", "low", "high", "shingles", "copy.source", "copy.open")
    dealt = dealt.groupBy("key", "copy.own", "copy.other").agg(F.collect_list(members).alias("windows"))
    window = "struct<order: long, pack: long, item: int, place: int>"
    return _stretches(scan(dealt.select("windows"), _further_sources, f"pack long, item int, place int, runs int, first {window}"))


def _short_hashes(text: bytes) -> np.ndarray:
    """Shingle hashes in 32 bits, which are enough to compare two texts."""
    return shingle_hashes(normal_words(text)).astype("<u4")


def _source_hashes(batches):
    for batch in batches:
        for pack, sizes, text, items in zip(*(batch[k] for k in ("pack", "sizes", "text", "items"))):
            text, ends = unpacked(text, sizes), np.cumsum(sizes)
            hashes = [_short_hashes(text[ends[i] - sizes[i] : ends[i]]).tobytes() for i in items]
            yield {"source_pack": [pack] * len(items), "source_item": items, "hashes": hashes}


def _compare(batches):
    for batch in batches:
        for pack, sizes, text, stretches in zip(*(batch[k] for k in ("pack", "sizes", "text", "stretches"))):
            text, ends = unpacked(text, sizes), np.cumsum(sizes)
            by_item = defaultdict(list)
            for s in stretches:
                by_item[s["item"]].append(s)
            found = set()
            for item, sources in by_item.items():
                own = _short_hashes(text[ends[item] - sizes[item] : ends[item]])
                covered = np.zeros(len(own) + WORDS, bool)
                for s in sorted(sources, key=lambda s: (s["own_low"] - s["own_high"], s["source"])):
                    # Words around these windows would have led to other sources, if they repeat too.
                    if covered[s["own_low"] : s["own_high"]].all():
                        continue
                    passages = common_passages(own, np.frombuffer(s["hashes"], "<u4"))
                    for start, end, _ in passages:
                        covered[start : end + SHINGLE_WORDS - 1] = True
                    found.update((item, start, end + SHINGLE_WORDS - 1, s["source"], similarity) for start, end, similarity in passages)
            yield {"pack": [pack], "passages": [[dict(zip(("item", "start", "end", "source", "similarity"), f)) for f in sorted(found)]]}


def _confirmed(packed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Passages that the candidates have in common with their sources, by pack."""
    wanted = pairs.select("source_pack", "source_item").distinct().groupBy(F.col("source_pack").alias("pack")).agg(F.collect_list("source_item").alias("items"))
    chosen = packed.join(wanted, "pack").select("pack", "sizes", "text", "items")
    sources = scan(chosen, _source_hashes, "source_pack long, source_item int, hashes binary")
    start = F.greatest(F.col("low") - _MARGIN, F.lit(0))
    hashes = F.substring("hashes", 4 * start + 1, 4 * (F.col("high") + _SPAN + _MARGIN - start))
    # A window of a pack gives one stretch at most, so what a pack gets is bounded by its own size.
    stretches = pairs.join(sources, ["source_pack", "source_item"]).select("pack", F.struct("item", "source", "own_low", "own_high", hashes.alias("hashes")).alias("stretch"))
    stretches = stretches.groupBy("pack").agg(F.collect_list("stretch").alias("stretches"))
    passages = "array<struct<item: int, start: int, end: int, source: long, similarity: double>>"
    return written(scan(packed.join(stretches, "pack"), _compare, f"pack long, passages {passages}"), "passages")


def _cut(batches):
    for batch in batches:
        for ids, sizes, text, found in zip(*(batch[k] for k in ("doc_ids", "sizes", "text", "found"))):
            text, at = unpacked(text, sizes), 0
            by_item = defaultdict(list)
            for f in sorted({tuple(f.values()) for f in found or []}):
                by_item[f[0]].append(dict(zip(("start", "end", "source", "similarity"), f[1:])))
            out: dict = {"doc_id": ids, "n_words": [], "n_repeated": [], "passages": [], "kept": []}
            for item, size in enumerate(sizes):
                own = text[at : at + size]
                at += size
                passages = by_item.get(item, [])
                words = [m.span() for m in _WORD.finditer(own)] if passages else []
                pieces, last, gone = [], 0, np.zeros(len(words), bool)
                for f in passages:
                    gone[f["start"] : f["end"]] = True
                for start, end in np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).reshape(-1, 2).tolist():
                    pieces.append(own[last : words[start][0]])
                    last = words[end - 1][1]
                out["n_words"].append(len(words) if passages else len(own.split()))
                out["n_repeated"].append(int(gone.sum()))
                out["passages"].append(passages)
                out["kept"].append(b"".join([*pieces, own[last:]]))
            yield out


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut out passages of 50 words or more that are near-duplicates of a passage of a document with a smaller id.

    Returns doc_id, n_words, n_repeated (words cut), passages (start and end in words, the source's id, the Jaccard similarity of
    their five-word shingles, at least 0.75) and kept, the text without them. Exact repeats are always found. A near copy
    is compared with the earlier documents that have a key in common with it, but not for words that are cut already; a long
    passage may be listed in overlapping parts. Windows of one key are compared in pairs of parts, so a key that very many
    documents share takes time with the square of their number, in bounded memory.
    A null text is empty. Documents with the same id don't repeat each other; those without an id come after all others and are
    nobody's source. An empty table gives an empty result, and columns other than doc_id and text are not looked at.
    """
    packed = packs(docs, joins=True)
    groups = key_groups(packed)
    schema = "key long, order long, pack long, item int, place int, runs int, join int"
    windows = written(scan(with_answers(packed, _keys, groups), _shared_windows(groups), schema), "windows")
    pairs, firsts = _candidates(windows)
    found = _confirmed(packed, pairs)
    for hidden in (_hidden_repeats, _hidden_copies):
        more = found.union(_confirmed(packed, hidden(packed, windows, firsts, found)))
        found = more.groupBy("pack").agg(F.flatten(F.collect_list("passages")).alias("passages"))
    passages = "array<struct<start: int, end: int, source: long, similarity: double>>"
    cut = scan(packed.join(found.withColumnRenamed("passages", "found"), "pack", "left"), _cut, f"doc_id long, n_words long, n_repeated long, passages {passages}, kept binary")
    return cut.withColumn("kept", F.col("kept").cast("string"))
