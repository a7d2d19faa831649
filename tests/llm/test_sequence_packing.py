"""Sequence packing against a piece-by-piece best fit and the tokenizer library."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.llm import sequence_packing
from logweave.llm.sequence_packing import Capacity
from logweave.llm.text import tokenizer_file


def one_by_one(lengths: list[int], capacity: Capacity) -> list[list[int]]:
    """Vector best fit that looks at every sequence for every piece."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention])
    residuals, filled = np.empty((0, 3)), []
    for length in sorted(lengths, reverse=True):
        left = residuals - [length, 1, length**2]
        norms = np.where((left >= 0).all(1), ((left / full) ** 2) @ np.array(capacity.weights), np.inf)
        if len(norms) == 0 or norms.min() == np.inf:
            residuals, norms = np.vstack([residuals, full]), np.append(norms, -1)
            filled.append([])
        at = int(norms.argmin())
        residuals[at] -= [length, 1, length**2]
        filled[at].append(length)
    return filled


@pytest.mark.parametrize("capacity", [Capacity(50, 50, 2500), Capacity(50, 4, 2500), Capacity(50, 9, 900), Capacity(40, 3, 700, (1.0, 0.5, 2.0))])
def test_plans_equal_packing_piece_by_piece(capacity):
    rng = random.Random(capacity.documents)
    for _ in range(40):
        lengths = [min(capacity.longest, 1 + int(rng.expovariate(0.08))) for _ in range(rng.randint(1, 300))]
        counts = collections.Counter(lengths)
        plan = sequence_packing.plan_sequences(counts, capacity)
        places = collections.defaultdict(list)
        for length, n in counts.items():
            for sequence, offset in zip(*plan.find(np.full(n, length), np.arange(n))):
                places[int(sequence)].append((int(offset), length))
        for pieces in places.values():
            pieces.sort()
            ends = np.cumsum([length for _, length in pieces])
            assert [at for at, _ in pieces] == [0, *ends[:-1]]
            assert ends[-1] <= capacity.tokens and len(pieces) <= capacity.documents
            assert sum(length**2 for _, length in pieces) <= capacity.attention
        assert sorted(places) == list(range(plan.sequences))
        assert plan.sequences == len(one_by_one(lengths, capacity))


def test_documents_are_whole_and_packed_tightly(spark, sf001):
    from tokenizers import Tokenizer

    path = tokenizer_file(sequence_packing.VOCABULARY)
    library = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    capacity = Capacity()
    packed = sequence_packing.pack_pieces(sequence_packing.tokenized_pieces(docs, path, capacity.longest), capacity).collect()
    places = lambda rows: sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    assert places(sequence_packing.packed_documents(spark, sf001).collect()) == places(packed)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    assert set(by_doc) == set(texts)
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        ids = [i for r in pieces for i in r.ids]
        assert ids == library.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [2048 * r.piece for r in pieces] and all(r.length == 2048 for r in pieces[:-1])
    for pieces in by_sequence.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]] and sum(pieces[-1]) <= 2048
    assert len(by_sequence) <= 1.01 * sum(r.length for r in packed) / 2048 + 1


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "_STRETCHES", sequence_packing.re.compile(r"[\s\S]{7}[^ \n]*|[\s\S]+"))
    path = tokenizer_file(sequence_packing.VOCABULARY)
    rows = [(1, None), (2, ""), (2, ""), (None, "Some WORDS  don't\nend <|endoftext|> here"), (4, "a " * 9000)]
    words = ["some", "words", "don", "'t", "end", "<|endoftext|>", "here", "the end token"]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("length", F.lit("clash"))
    pieces = sequence_packing.tokenized_pieces(docs, path, 2048)
    packed = sequence_packing.pack_pieces(pieces.withColumn("part", F.lit("clash")))
    assert {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == {1: 1, 2: 2, None: len(words), 4: 9001}
    joined = sequence_packing.sequences(packed).collect()
    assert len(joined) == 5 and sorted(len(r.ids) for r in joined)[1:] == [2048] * 4
    assert sequence_packing.pack_pieces(pieces.limit(0)).count() == 0


def test_words_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file(sequence_packing.VOCABULARY))
    words = sequence_packing._Words(library)
    rng = random.Random(3)
    scraps = ["Σ", "ΑΣ ", "e\u0301", " \u0301x", "\u1100\u1161", "\x1c", "\x85", "\xa0", "\u3000", "\u2028", "<|endoftext|>", "<|endof", "text|>", "'S", "it's ", "12", "K", "İ", "ǅ", "日本", "❤\ufe0f ", "\u200b", "\t", "a", "."]
    for _ in range(3000):
        text = "".join(rng.choices(scraps, k=rng.randint(1, 12)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_texts_encoded_together_look_up_each_word_once(monkeypatch):
    from tokenizers import Tokenizer

    class Counted(sequence_packing._Words):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    library = Tokenizer.from_file(tokenizer_file(sequence_packing.VOCABULARY))
    rng = random.Random(4)
    scraps = ["Σ", "ΑΣ ", "e\u0301", " \u0301x", "\x1c", "\x85", "\xa0", "\u3000", "<|endoftext|>", "'S", "it's ", "İ", "日本", "\v", "\f", "\r\n", "\t", "a", ".", "É", "ß", "ÿ", "×", "'", "'LL", "'re", "Ve", "7", "<|", "|>", "µ", "\u0338"]
    texts = [None, "", " ", *("".join(rng.choices(scraps, k=rng.randint(1, 12))) for _ in range(2000))]
    expected = [library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    for stretch in (sequence_packing.STRETCH, 9):
        monkeypatch.setattr(sequence_packing, "STRETCH", stretch)
        found = sequence_packing._Words(library).encode_all(pa.array(["left out", *texts])[1:])
        assert [ids.tolist() for ids in found] == expected
    monkeypatch.undo()
    words = Counted(library)
    assert [len(ids) for ids in words.encode_all(pa.array(["the cat the cat", "the cat"] * 50))] == [5, 3] * 50
    assert words.looked_up == 2


def test_words_that_differ_in_case_or_punctuation_are_encoded_once():
    from tokenizers import Tokenizer

    class Counted:
        def __init__(self, library):
            self.library, self.encoded = library, []
            self.to_str = library.to_str

        def encode(self, word, **options):
            self.encoded.append(word)
            return self.library.encode(word, **options)

    library = Counted(Tokenizer.from_file(tokenizer_file(sequence_packing.VOCABULARY)))
    sequence_packing._Words(library).encode_all(pa.array(["Été, été. ÉTÉ été", "été,"]))
    assert sorted(library.encoded) == [",", ".", "été"]
