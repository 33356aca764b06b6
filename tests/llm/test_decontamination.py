import random
import re

from causeway.llm import decontamination
from rows import ODD_TEXTS, documents, with_odd_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _small(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def brute_force(text, items, window=13):
    words = WORD.findall(_small(text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall(_small(item or ""))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


def _items(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def _check(spark, texts, items):
    docs = with_odd_columns(documents(spark, texts), "spans", "items", "n_words")
    rows = {r.doc_id: r for r in decontamination.contamination(docs, _items(spark, items)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n, hit, found = brute_force(text, items)
        assert (rows[i].n_words, rows[i].n_hit, rows[i]["items"]) == (n, hit, found), text
        assert rows[i].contaminated == (hit > 0 and 20 * hit >= n)
        assert rows[i].text == text


def test_matches_brute_force_on_few_words(spark, monkeypatch):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice("a b c".split()) for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 8, 12, 13, 14, 20, 30]))) for i in range(8)] + [(2, text(15)), (100, None), (101, "- -")]
    items = [x for x in items if x[1] is None or len(x[1]) > 4 or x[1] == "- -"]
    texts = [text(draw.randrange(60)) for _ in range(60)] + [items[0][1], f"x {items[3][1]}, Y {items[3][1].upper()}"]
    _check(spark, texts, items)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)  # several automata, one after the other
    _check(spark, texts, items)


def test_odd_texts_and_no_items(spark):
    _check(spark, ODD_TEXTS, [(7, "Don't we'll"), (9, "日本語 テスト"), (9, "日本語 テスト")])
    _check(spark, ODD_TEXTS, [])
    assert decontamination.contamination(documents(spark, []), _items(spark, [(1, "a b")])).count() == 0


def test_contaminated_spans_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    far = "word " * 400
    hits = decontamination.contamination(documents(spark, [f"Before, {item.upper()}! After.", far + item, None]), _items(spark, [(1, item)]))
    assert [r.text for r in decontamination.remove_spans(hits).orderBy("doc_id").collect()] == ["Before, ! After.", far + item, None]
