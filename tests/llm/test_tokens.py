"""Token ids against the libraries that define them, and the packing of sequences."""

import os
import zlib
from collections import Counter

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tripscore.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks
from tripscore.llm.packing import END_ID, PieceIds, pack_documents, plan_fillings

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library_and_decode_to_the_text(odd_docs, no_docs):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    rows = decode(encode(odd_docs, RANKS), RANKS).collect()
    assert sorted((r["doc_id"] or 0, r["tokens"], bytes(r["bytes"])) for r in rows) == sorted(
        (i or 0, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in ODD_TEXTS)
    assert decode(encode(no_docs, RANKS), RANKS).count() == 0


def test_pieces_hold_each_id_once_and_fill_sequences_without_gaps(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    rows = pack_documents(odd_docs, WORDS).toPandas()
    for doc_id, text in {(i, t) for i, t in ODD_TEXTS if i not in (None, 6)}:
        own = rows[rows["doc_id"] == doc_id].sort_values("start")
        assert [x for ids in own["ids"] for x in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert all(zlib.crc32(np.array(ids, "<u4").tobytes()) == crc for ids, crc in zip(own["ids"], own["ids_crc32"]))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 2048
    assert pack_documents(no_docs, WORDS).count() == 0


def test_new_pieces_of_many_texts_are_looked_up_at_once():
    tokenizer = Tokenizer.from_file(WORDS)
    # made-up texts: contractions, signs, controls, final sigmas, letters that only compose in lower case, and every settled character
    texts = ["", "It's 'S we'LL ''s 12\u0663", "\u03a3\u0391\u03a3 J\u030c \u0130x", "a\u00a0b\u2003c\td\x1ce\x85f", "\n\n  x  ", "\ufb01n \u00bd \u2460",
             "\U0001f468\u200d\U0001f469", *("".join(map(chr, range(start, start + 16))) for start in (*range(0, 0x530, 16), *range(0x2000, 0x2070, 16),
             *range(0x3000, 0xA000, 16), *range(0xAC00, 0xD7A0, 16))), *(f"x{chr(c)}\u0301 {chr(c)}\u0308y" for c in range(0x20, 0x530))]
    known = PieceIds(tokenizer, limit=100)
    calls, encode = [], known.pieces.encode
    known.pieces = type("Counted", (), {"encode": lambda self, *args, **options: calls.append(args) or encode(*args, **options)})()
    expected = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert known.encode(texts) == expected
    assert len(calls) == 1
    assert known.encode(texts[:3]) == expected[:3] and len(known) < 100


def test_fillings_use_every_piece_and_leave_little_room():
    rng = np.random.default_rng(5)
    counts = {int(length): int(n) for length, n in zip(rng.permutation(2048)[:900] + 1, rng.integers(1, 1000, 900))}
    used, windows = Counter(), 0
    for times, filling in plan_fillings(counts):
        assert sum(length * copies for length, copies in filling) <= 2048
        windows += times
        for length, copies in filling:
            used[length] += times * copies
    assert used == counts
    assert windows <= 1.05 * sum(length * n for length, n in counts.items()) / 2048
