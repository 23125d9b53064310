"""Token alignment against a plain walk over the bytes of each text."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import pytest

from deskpulse.llm.alignment import align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    """(counts, digest) of each text and the number of links of each pair of ids."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        a_bytes = {int(i): base64.b64decode(t) for t, i in map(bytes.split, f)}
    links, rows = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spell = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(spell) != (" " + text).encode() if text else True:
            links.append([])
            rows.append((0, 0, 0, 0, ""))
            continue
        a_of = [i for i, t in enumerate(a) for _ in a_bytes[t]]
        b_of = [i for i, s in enumerate(spell) for _ in s]
        own = sorted(set(zip(a_of, b_of)))
        cuts = [i + 1 for i in range(len(a_of)) if i + 1 == len(a_of) or (a_of[i] != a_of[i + 1] and b_of[i] != b_of[i + 1])]
        groups = [(sorted(set(a_of[i:j])), sorted(set(b_of[i:j]))) for i, j in zip([0, *cuts], cuts)]
        written = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[i]) for i in y) for x, y in groups)
        links.append([(a[i], b[j]) for i, j in own])
        rows.append((len(a), len(b), len(groups), len(own), hashlib.sha256(written.encode()).hexdigest()))
    counts = Counter(p for own in links for p in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(*r[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), r[4]) for r, own in zip(rows, links)], counts, best


@pytest.mark.parametrize("table_pairs", [0, 30, 250_000])
def test_alignment_equals_a_plain_walk(spark, table_pairs):
    """Made-up texts: repeats, several scripts, special tokens as text, control characters, a long text, and texts without tokens."""
    texts = ["The unbelievable tokenizers, again!", "The unbelievable tokenizers, again!", "naïve façade 東京 🙂🙂 x", "<|endoftext|> <s>a</s>", " ", "a  b\t\n\nc",
             "\x00 aaa aaaa", None, "", "has ▁ a mark", "1234567 89,5", "aaaaaaaaaaaaaaaa" * 3000, " word" * 5000, "Ünïcödé <0x41> A"]
    docs = spark.createDataFrame([(i // 2, t, 1, "s") for i, t in enumerate(texts)], "doc_id int, text string, number int, same string")
    aligned, links = align_tokenizers(docs.repartition(3), *FILES, table_pairs=table_pairs)
    want, counts, best = plain(texts)
    assert sorted(tuple(r) for r in aligned.collect()) == sorted((i // 2, *w) for i, w in enumerate(want))
    assert {(r.first_id, r.second_id): (r.n, r.best) for r in links.collect()} == {p: (n, n == best[p[1]]) for p, n in counts.items()}


def test_no_texts(spark):
    aligned, links = align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), *FILES)
    assert aligned.count() == 0 and links.count() == 0
