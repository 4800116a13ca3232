"""Benchmark passages, conversation prefixes and token alignment against plain versions; all rows are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from obsflow.llm import alignment, lexicon, prefix_trie, winnowing
from obsflow.llm.memo import Memo


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _contamination(docs, items):
    passages = defaultdict(set)
    for item, text in items:
        words = _words(text)
        n = min(10, len(words))
        for a in range(len(words) - n + 1 if words else 0):
            passages[tuple(words[a : a + n])].add(item)
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for n in {len(p) for p in passages}:
            for a in range(len(words) - n + 1):
                if items_here := passages.get(tuple(words[a : a + n])):
                    hit |= set(range(a, a + n))
                    found |= {str(i) for i in items_here if i is not None}
        yield doc, len(words), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)

    def some(n):
        return rng.choices(["ab", "É", "é", "c3", "漢", "the", "of"], k=n)

    items = [(i, " ".join(some(rng.randint(1, 30)))) for i in range(40)]
    items += [(40, None), (41, " .. "), (42, "a a a a a a a a a a a a"), (42, "a a a a a a a a a a a a"), (None, "no id but ten words in this one item here")]
    docs = [(i, " ".join([*some(rng.randint(0, 60)), rng.choice(items)[1] or "", *some(9)])) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "A-a.a " * 400), (3, "other text, same id, " + items[0][1]), (5, docs[5][1]), (63, "NO id,but ten\nwords in this one item here!")]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n_words int, digest string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = winnowing.contamination(df, benchmark)
    got = sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in found.collect())
    assert got == sorted(_contamination(docs, items))
    assert winnowing.contamination(df.limit(0), benchmark).count() == 0
    assert winnowing.contamination(df, benchmark.limit(0)).where("n_hit = 0").count() == len(docs)


def _trie(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    below, sums = defaultdict(list), {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        parts = [sums[x] for x in below[path]]
        sums[path] = (sum(x[0] for x in parts) or 1, own + sum(x[1] for x in parts))
        if path:
            below[path[:-1]].append(path)
        ids = ",".join(map(str, sorted(ends.get(path, []))))
        yield (min(members[path]), len(path), min(members[path[:-1]]) if path else -1, len(members[path]), len(below[path]),
               *sums[path], hashlib.sha256(ids.encode()).hexdigest())


def test_prefix_nodes_equal_brute_force(spark):
    rng = random.Random(2)
    convs = {c: tuple((rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.randint(1, 5))) for c in range(-3, 300)}
    convs |= {c: (("user", "same"), ("assistant", "to all")) for c in range(1000, 1400)} | {7: tuple(("user", str(i)) for i in range(60)), 2000: ()}
    rows = [(c, i or None, r or None, t or None, 0) for c, turns in convs.items() for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    found = prefix_trie.prefix_nodes(turns, spark.createDataFrame([(2000,), (7,)], "conv_id long"))
    got = sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())
    assert got == sorted(_trie(convs))
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0


def test_alignment_equals_the_libraries(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    whole = Tokenizer.from_file(paths[0])
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    texts = [None, "", " ", "   ", "a  b \n c\n\n d\n e \t f  ", "<|endoftext|> <s> </s> x", "\n a", "a ▁ mark of one tokenizer", "a\x00b c　 d e",
             " \n \n x   yy   ", " \n \n x   yy   ", "é 漢字 🙂🙂 it's I'LL 12345 ---- ....", "the end \r\n \r\n", "unbelievable " * 3000]
    counts, sizes = Counter(), []
    for text in texts:
        known = text and "▁" not in text  # that character reads back as a space
        sizes.append((len(whole.encode(" " + text, add_special_tokens=False).ids), len(pieces.encode(text))) if known else (0, 0))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = alignment.align_tokens(df, *paths).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b) for r in got] == sizes
    # Links of plain words: the tokenizers' tokens that end at one character.
    plain = [i for i, t in enumerate(texts) if t and t.isascii()]
    links = {}
    for i in plain:
        code = whole.encode(" " + texts[i], add_special_tokens=False)
        ends_a = {end: token for token, (_, end) in zip(code.ids, code.offsets, strict=True)}
        size, ends_b = 0, {}
        for token in pieces.encode(texts[i]):
            size += 1 if pieces.is_byte(token) else len(pieces.id_to_piece(token))
            ends_b[size] = token
        links[i] = [(ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys())]
    assert {i: got[i].n_links for i in plain} == {i: len(x) for i, x in links.items()}
    only = alignment.align_tokens(df.where(df.doc_id.isin(plain)), *paths).collect()
    for x in links.values():
        counts.update(x)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert {r.doc_id: (r.n_best, r.count_sum) for r in only} == {
        i: (sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x)) for i, x in links.items()}
    assert alignment.align_tokens(df.limit(0), *paths).count() == 0


def test_alignment_keeps_its_memory_bounded(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.setattr(alignment, "MEMORY_BYTES", 8_000)
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as spec, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        tokens = alignment.Aligner(spec.read(), model.read())
    first = tokens.align(["some words"])[0]
    for i in range(20):
        tokens.align([" ".join(f"word{i}x{k}" for k in range(30))])
        assert len(tokens.known) <= 60
    assert tokens.align(["some words"])[0] == first


def test_memo_keeps_to_its_bytes():
    memo = Memo(lambda words: (np.arange(len(words), dtype=np.int32), np.arange(len(words) + 1)), limit=20_000)
    for i in range(30):
        assert memo.count(pa.array([f"{i}-{k}" for k in range(60)])).tolist() == [1] * 60
        assert memo.held <= 20_000 and len(memo.known) <= 130


def test_ids_read_back_in_the_same_step(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "Some words, some more."), (2, None), (3, "")], "doc_id long, text string")
    once = lexicon.encode(docs, path, read_back=True)
    assert sorted(once.collect()) == sorted(lexicon.decode(lexicon.encode(docs, path), path).collect())
