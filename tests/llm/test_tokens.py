import random

import pytest

from routelens.llm import packing, token_counts, tokens
from tests.llm.plain import documents, tokenizer_file

TEXTS = [
    None,
    "",
    " ",
    "The quick brown fox, it's 12,345 metres away!  \n\n\tAnd back.",
    "ÀÉÎ çedilla ﬁne — “quoted” 東京タワー Привет мир 🙂👩‍👩‍👧",
    "e\u0301 A\u030a \u00a0 non\u2003breaking \u0085 x\u200by",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab" * 5,
    "<|endoftext|> in the <|middle|> of <|endoftext|>text",
    "x" * 3000 + " " * 500 + "y",
]


def mixed_texts():
    rng = random.Random(9)
    letters = "aaeeiounstrlmdc  ''.,-0159\n\tÉßñ漢字ж🙂_#"
    return ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(300)]


@pytest.mark.parametrize("encoder", [tokens.prefix_trie_encoder, tokens.library_encoder])
def test_word_tokens_equal_the_library(encoder):
    path = tokenizer_file("word_bpe_49k.json")
    library, cache = tokens.plain_tokenizer(path), tokens.WordCache(path, encoder)
    texts = TEXTS + mixed_texts()
    for text, ids in zip(texts, cache.encode(texts)):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == wanted, text
        assert cache.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_byte_tokens_equal_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library, encode = tokens.plain_tokenizer(path), packing.ByteTokenizer(path).encode
    for text in TEXTS + mixed_texts():
        assert encode(text or "").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_packing_places_every_id_once(spark):
    import numpy as np

    path = tokenizer_file("byte_bpe_50k.json")
    library = tokens.plain_tokenizer(path)
    rng = random.Random(2)
    rows = [(i, t) for i, t in enumerate(TEXTS + mixed_texts())] + [(900, " ".join(str(rng.random()) for _ in range(900)))]
    pieces = packing.pack(documents(spark, rows), path).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in rows:
        own = sorted(by_document[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        total = sum(p.length for p in own)
        assert total <= 1024 and total & (total - 1) == 0
    assert packing.pack(documents(spark, []), path).count() == 0


def test_packing_balances_cost():
    import numpy as np

    lengths = np.array([512] * 8 + [8] * 512)
    loads = {}
    for _, _, n, sequence, _ in packing.assign(lengths, 1024):
        loads.setdefault(sequence, []).append(n)
    costs = [sum(packing.LINEAR * n + packing.QUADRATIC * n * n for n in s) for s in loads.values()]
    assert max(costs) < 1.1 * min(costs)


def test_totals_follow_signed_changes(spark, tmp_path):
    counts = "doc_id long, source string, lang string, tokenizer string, tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v", 5), (2, "a", "en", "v", 7), (3, None, None, "v", 0)], counts)
    revised = spark.createDataFrame([(1, "a", "en", "v", 6), (4, "b", "en", "v", 1)], counts)
    old = first.where("doc_id < 3")
    ledger = str(tmp_path / "ledger")
    assert token_counts.totals(spark, ledger).count() == 0
    assert token_counts.commit(token_counts.changes(None, first), ledger, "one")
    assert not token_counts.commit(token_counts.changes(None, first), ledger, "one")
    assert token_counts.commit(token_counts.changes(old, revised), ledger, "two")
    assert not token_counts.commit(token_counts.changes(old, revised), ledger, "two")
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, ledger).collect()}
    assert got == {("a", "en"): (1, 6), ("b", "en"): (1, 1), (None, None): (1, 0)}
