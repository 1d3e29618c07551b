"""Packing, tokenizer alignment and the manifest against plain-Python versions."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docket.llm import lattice_model, merkle_manifest, pattern_packing, tokenizer_alignment
from docket.llm.token_words import ByteVocabulary, byte_of_character, cut_texts, tokenizer_file

DOCS = "doc_id bigint, text string, source string, lang string, n_chars bigint, n bigint, own string, block string"
ODD = ["a", "b1", " ", "  ", "\n", "\t", "'re", "'S", "!", "é", "中", "▁", "\x1c", "\x85", "\xa0", "　", "​", "😀", "\x00",
       "<|endoftext|>", "<s>", "<0x41>", "\r", ". ", "word ", "Other "]


@pytest.fixture(scope="module")
def byte_tokenizer():
    found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts of odd characters, long ones, a million blanks, copies, repeated
    rows, null and empty texts, null and repeated ids, and columns named like the operators' own."""
    rng = random.Random(5)
    texts = ["".join(rng.choices(ODD, k=rng.randint(0, 60))) for _ in range(60)]
    texts += [" ".join(rng.choices(["one", "two", "three\n", "fourteen"], k=n)) for n in (2046, 2047, 2048, 2049, 9000, 700, 700)]
    texts += ["x" + "\n" * 1_000_000 + "y", "ab" * 20_000, None, "", "", " "]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3 if i % 2 else 0}", "en", len(t or ""), 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id", "s1", None, None, 1, "x", "y"), (5, "again", "s1", "en", 5, 1, "x", "y")], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_word_by_word_ids_are_those_of_the_whole_text(byte_tokenizer):
    rng = random.Random(2)
    texts = ["".join(rng.choices(ODD, k=rng.randint(0, 12))) for _ in range(5000)]
    vocabulary = ByteVocabulary(tokenizer_file("byte_bpe_50k.json"))
    for cut in cut_texts(pa.array(texts), 500):
        ids = vocabulary.encode_pieces(cut.distinct).take(cut.which)
        for i, row in enumerate(cut.rows):
            got = ids.ids[ids.first[cut.first[i]] : ids.first[cut.first[i + 1]]].tolist()
            assert got == byte_tokenizer.encode(" " + texts[row], add_special_tokens=False).ids, repr(texts[row])


def test_packed_sequences_hold_every_document_once(docs, empty, byte_tokenizer):
    size = 2048
    want = Counter()
    for r in docs.collect():
        ids = [*byte_tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        opening = len(ids) % size or size
        for piece, start in enumerate([0, *range(opening, len(ids), size)]):
            part = ids[start : start + size if piece else opening]
            want[r.doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    rows = pattern_packing.pack_documents(docs).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= 1.05 * sum(n for *_, n in (p for s in sequences.values() for p in s)) / size + 1
    assert pattern_packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("middle", [20, 300, 900])
def test_plans_come_near_the_fewest_sequences(middle):
    lengths = np.clip(np.random.default_rng(1).lognormal(np.log(middle), 1, 40_000).astype(int), 1, 2048)
    plan = pattern_packing.plan_packing(np.bincount(lengths, minlength=2049))
    placed = Counter()
    for content, n in plan:
        assert sum(length * each for length, each in content) <= 2048
        for length, each in content:
            placed[length] += each * n
    assert placed == Counter(lengths.tolist())
    assert sum(n for _, n in plan) <= 1.002 * lengths.sum() / 2048 + 1


def aligned_by_hand(rows, byte_tokenizer):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte = byte_of_character()
    token_a = {i: bytes(byte[c] for c in t) for t, i in byte_tokenizer.get_vocab().items() if t != "<|endoftext|>"}

    def token_b(i: int) -> bytes:
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()

    found, counts = [], Counter()
    for r in rows:
        text = " " + (r.text or "")
        a, b = byte_tokenizer.encode(text, add_special_tokens=False).ids, model.encode(text[1:])
        if not r.text or b"".join(map(token_b, b)) != text.encode():
            found.append((r.doc_id, [], [], [], []))
            continue
        spans = []
        for ids, token in ((a, token_a.get), (b, token_b)):
            ends = np.cumsum([len(token(i)) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        links, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            links.append((a[i], b[j]))
            end_a, end_b = spans[0][i][1], spans[1][j][1]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        both = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        texts, at = [], [0, 0]
        for end in both:
            sides = []
            for side in (0, 1):
                low = at[side]
                while at[side] < len(spans[side]) and spans[side][at[side]][1] <= end:
                    at[side] += 1
                sides.append(",".join(str(t) for *_, t in spans[side][low : at[side]]))
            texts.append("|".join(sides))
        counts.update(links)
        found.append((r.doc_id, a, b, texts, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return Counter(
        (i, len(a), len(b), len(texts), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         sha(";".join(texts)) if texts else "") for i, a, b, texts, links in found)


@pytest.mark.parametrize("sent", [1 << 20, 20])
def test_alignment_matches_brute_force(docs, empty, byte_tokenizer, monkeypatch, sent):
    """Also where most pairs' counts are looked up by a join."""
    monkeypatch.setattr(tokenizer_alignment, "MOST_SENT", sent)
    got = Counter(tuple(r) for r in tokenizer_alignment.alignment_report(docs).collect())
    assert got == aligned_by_hand(docs.collect(), byte_tokenizer)
    assert tokenizer_alignment.alignment_report(empty).count() == 0


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over ``nodes`` and each one's siblings, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            run = i - i % 3
            for leaf in below[i]:
                paths[leaf].append((nodes[run:i], nodes[i + 1 : run + 3]))
        below = [sum(below[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def manifest_by_hand(rows):
    def leaf(r, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for members in groups.values():
        members.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
    trees = [tree([leaf(r, r.text) for r in groups[s]]) for s in order]
    root, ups = tree([sub for sub, _ in trees])
    out = Counter()
    for source, (sub, paths), up in zip(order, trees, ups, strict=True):
        for r, path in zip(groups[source], paths, strict=True):
            is_changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0
            now = leaf(r, r.text.replace("\n", "") if is_changed and r.text else r.text)
            for left, right in path + up:
                now = sha(*left, now, *right)
            siblings = sha(*(h for left, right in path + up for h in left + right))
            out[r.doc_id, leaf(r, r.text), sub, root, siblings, now, now == root] += 1
    return out


@pytest.mark.parametrize("levels", [2, 5])
def test_manifest_matches_brute_force(docs, empty, monkeypatch, levels):
    """Also where the trees take several rounds of blocks."""
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    assert Counter(tuple(r) for r in merkle_manifest.tamper_report(docs).collect()) == manifest_by_hand(docs.collect())
    assert merkle_manifest.tamper_report(empty).count() == 0


def test_the_lattice_knows_every_piece_of_the_vocabulary():
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    names = {model.id_to_piece(i).replace("▁", " ").encode().lower() for i in range(3, model.get_piece_size()) if not model.is_byte(i)}
    wanted = {n for n in names if b" " not in n[1:]} | {bytes([i]) for i in range(256)}
    pieces = lattice_model.read_pieces(path)
    assert len(pieces) == len(wanted) and pieces.longest == max(map(len, wanted)) > 16
