"""What the text jobs return, against plain Python over the smallest and the odd tables."""

import hashlib
import os
import re
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from qalake.llm import jobs
from tests.conftest import data_root

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows(result, *columns):
    return {r[0]: tuple(r[1:]) for r in result.select("doc_id", *columns).collect()}


def sha(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_benchmark_contamination(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(item.text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item.item_id))
    sizes = sorted({len(w) for w in windows})
    want = {}
    for key, text in texts(spark, folder).items():
        w, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                found = windows.get(tuple(w[i:i + size]))
                if found:
                    items |= found
                    hit.update(range(i, i + size))
        want[key] = (len(w), len(hit), len(items), sha(sorted(items)),
                     bool(hit) and 20 * len(hit) >= len(w))
    assert rows(jobs.benchmark_contamination(spark, folder), "n_words", "n_hit", "n_items",
                "items_sha256", "contaminated") == want


def test_token_counts(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {}
    for key, text in texts(spark, folder).items():
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        want[key] = (len(text.encode()), n, n > 2048)
    assert rows(jobs.token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit") == want


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for key, text in texts(spark, folder).items():
        w = WORD.findall(text.translate(LOWER))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64)
                          if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {}
    for key in sorted(prints):
        if key not in group:
            group[key], reached = key, [key]
            while reached:
                at = prints[reached.pop()]
                near = [k for k in prints if k not in group and (at ^ prints[k]).bit_count() <= 3]
                group.update(dict.fromkeys(near, key))
                reached += near
    assert rows(jobs.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == {
        key: (f"{bits:016x}", group[key]) for key, bits in prints.items()}


def test_quality_measures(spark, folder):
    want = {}
    for key, text in texts(spark, folder).items():
        w = WORD.findall(text)
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        count = Counter(runs)
        repeated = len({i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[key] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), repeated,
                     len(w) < 50 or 100 * repeated > 50 * len(w))
    got = rows(jobs.quality_votes(spark, folder), "n_words", "word_chars", "n_symbols",
               "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {key: row[:-1] for key, row in got.items()} == want
    assert not any(failed and kept for *_, failed, kept in got.values())


def listed(text, forms):
    return [(kind, m.start(), m.end()) for kind, (pattern, fits) in forms.items()
            for m in re.finditer(pattern, text, re.A) if fits(m)]


def same_spans(result, texts, forms, order):
    got = rows(result, *[f"n_{kind}" for kind in forms], "base_sha256")
    for key, text in texts.items():
        spans = sorted(listed(text, forms), key=order)
        count = Counter(kind for kind, _, _ in spans)
        assert got[key] == (*[count[k] for k in forms], sha(f"{k}:{a}:{b}" for k, a, b in spans))
    assert len(got) == len(texts)


def test_credential_spans(spark, folder):
    forms = {
        "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    kinds = list(forms)
    same_spans(jobs.credential_spans(spark, folder), texts(spark, folder), forms,
               lambda s: (s[1], kinds.index(s[0])))


def test_personal_data_spans(spark, folder):
    def digits(m):
        return [int(c) for c in m[0] if c.isdigit()]

    def luhn(m):
        d = digits(m)[::-1]
        return 13 <= len(d) <= 19 and (
            sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    kinds = list(forms)
    same_spans(jobs.personal_data_spans(spark, folder), texts(spark, folder), forms,
               lambda s: (kinds.index(s[0]), s[1]))
