"""Alignment of two tokenizers against a plain comparison of token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamtally.llm import alignment

TEXTS = [
    "The quick brown fox, it's 10 000 km away.",
    "The the the thermodynamics  of  double  spaces \n\n and\ttabs ",
    "漢字 and naïve café 🙂🙂 <s> </s> <|endoftext|> <0x41>",
    "a" * 3000 + " " * 500 + "\r\n};\r\n",
    "nul \x00 byte",
    "this ▁ is written for a space",
    "",
    None,
    " ",
]


@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60))), min_size=1, max_size=4))
def test_shared_ends(texts):
    a, b, last = [], [], []
    for i, (own, other) in enumerate(texts):  # every text has 61 bytes
        a += [61 * i + x for x in sorted(own | {61})]
        b += [61 * i + x for x in sorted(other | {61})]
        last.append(len(a) - 1)
    found = alignment.shared_ends(np.array(a), np.array(b), np.array(last))
    assert [a[i] for i in found] == sorted(set(a) & set(b))


def _byte_level_characters() -> dict[str, int]:
    """Characters that stand for bytes in the byte-level vocabulary: printable Latin-1 ones for
    themselves, the others for the remaining bytes in order."""
    own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _plain(texts, folder):
    model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    pieces = alignment.PieceEncoder(os.path.join(folder, alignment.PIECE_MODEL))
    characters = _byte_level_characters()
    rows = []
    for text in texts:
        a = model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces([text or ""])[0]
        a_ends = np.cumsum([len(bytes(characters[c] for c in model.id_to_token(i))) for i in a]).tolist()
        b_ends = np.cumsum([len(pieces.bytes[i]) for i in b]).tolist()
        if not text or b"".join(pieces.bytes[i] for i in b) != b" " + text.encode():
            rows.append(([], [], [], []))
            continue
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        rows.append((a, b, groups, [(x[-1], y[-1]) for x, y in groups]))
    return rows


def test_groups_and_links(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.setattr(alignment, "COMMON_SHARE", 20)  # so that both ways of looking up a pair are used
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string, row int, links string")
    aligned = alignment.align_tokens(docs, "doc_id", "text", folder).cache()
    found = {r.doc_id: r for r in aligned.collect()}
    scores = {r.doc_id: (r.n_best, r.count_sum) for r in alignment.score_links(aligned, alignment.link_counts(aligned), "doc_id").collect()}
    want = _plain([*TEXTS, TEXTS[0]], folder)
    counts = Counter(link for row in want for link in row[3])
    most = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    for i, (a, b, groups, links) in enumerate(want):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (len(a), len(b), len(groups))
        assert found[i].groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert Counter({(x.a, x.b): x.n for x in found[i].links}) == Counter(links)
        if links:
            assert scores[i] == (sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
    assert not want[5][0] and want[4][0]
    assert alignment.align_tokens(docs.limit(0), "doc_id", "text", folder).isEmpty()
