"""Token alignment against the tokenizers themselves and a plain count of all links."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from ludex.llm import queries
from ludex.llm.token_alignment import common_ends

ODD = "0123456789'.,;:!?-_/\t\n\r   \u0085 　éßñøж中文日本語😀👩‍💻́▁<>|"


def texts() -> list[str | None]:
    """Invented texts: words, odd characters, strings of special tokens, runs without a space."""
    draw = random.Random(3)
    words = ["the", "Token", "don't", "alignment", "42", "naïve", "x" * 9, "<|endoftext|>", "<s>", "<0x41>", "return;"]
    found = [None, "", " ", "\n\n", "a", "same text", "same text", "=" * 5000, "ab" * 3000, " ".join(draw.choices(words, k=20_000))]
    found += ["".join(draw.choices(ODD + "etaoin shrdlu", k=draw.randrange(1, 80))) for _ in range(150)]
    return found + [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(100)]


def expected(texts):
    """The report worked out token by token with the tokenizers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    groups = []
    for text in texts:
        whole, lists = f" {text}".encode(), []
        if text:
            ids = first.encode(f" {text}", add_special_tokens=False).ids
            lists.append([(t, bytes(letter.get(c, 0) for c in first.id_to_token(t))) for t in ids])
            pieces = [(t, second.id_to_piece(t)) for t in second.encode(text)]
            lists.append([(t, bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode()) for t, p in pieces])
        found = []
        if text and all(b"".join(b for _, b in x) == whole for x in lists):
            ends = [{}, {}]
            for k, tokens in enumerate(lists):
                at = 0
                for n, (_, piece) in enumerate(tokens):
                    at += len(piece)
                    ends[k][at] = n + 1
            cuts = sorted(ends[0].keys() & ends[1].keys())
            last = (0, 0)
            for cut in cuts:
                now = (ends[0][cut], ends[1][cut])
                found.append(tuple([t for t, _ in x[a:b]] for x, a, b in zip(lists, last, now)))
                last = now
        groups.append(found)
    links = [Counter((a, b) for p, q in found for a in p for b in q) for found in groups]
    count = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for found, linked in zip(groups, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        yield (
            *(sum(len(group[k]) for group in found) for k in (0, 1)), len(found), sum(linked.values()),
            sum(n for pair, n in linked.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in linked.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        )


def test_report_equals_a_plain_alignment(spark, tmp_path):
    rows = texts()
    table = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(rows)], "doc_id long, text string, row string, block int")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.aligned_tokens(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(expected(rows)))


def test_repeated_rows_rows_without_id_and_empty_tables(spark, tmp_path):
    rows = [(1, "two words"), (1, "two words"), (None, "two words"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/some/documents.parquet")
    found = queries.aligned_tokens(spark, f"{tmp_path}/some").collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.aligned_tokens(spark, f"{tmp_path}/none").count() == 0


def test_galloping_finds_every_common_value_from_any_start():
    draw = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(draw.integers(0, 300, draw.integers(1, 90))) for _ in range(2))
        at, other = common_ends(a, b, draw.integers(0, len(b), len(a)))
        assert a[at].tolist() == b[other].tolist() == np.intersect1d(a, b).tolist()
