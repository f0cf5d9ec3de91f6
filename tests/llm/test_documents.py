"""Operators on documents against brute force, on rows made up here, odd ones included."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from trolley.llm import bpe, language, line_dedup, mixing, near_duplicates, personal_data, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, component string"


def table(spark, texts, langs=None, sources=None):
    """A documents table with two extra columns whose names the operators use themselves."""
    rows = [(k, t, langs[k] if langs else "en", sources[k] if sources else "s", len(t or ""), "x", "y")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


ODD = [None, "", " \n\t", "one", "ONE", "two words", "a b c d", "é ß 漢字 🎉", "x" * 50_000, "> # | %"]


@pytest.fixture(scope="module")
def copies():
    """Texts with chains of edited copies, equal copies and odd texts."""
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, rng.choice([8, 60, 300]))
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(base))
            if rng.random() < 0.8:
                base = list(base)
                base[rng.randrange(len(base))] = "edited"
    rng.shuffle(texts)
    return texts


def test_near_duplicates_equal_brute_force(spark, copies):
    sets = []
    for text in copies:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("ONE", "one"))
        sets.append({tuple(w)} if 0 < len(w) < 5 else {tuple(w[k:k + 5]) for k in range(len(w) - 4)})
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    for block in (near_duplicates.BLOCK_SHINGLES, 200):
        got = near_duplicates.near_duplicate_groups(table(spark, copies), block_shingles=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
            k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


def test_language_is_right_on_unseen_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ba", "lo", "mi", "ter"], "bb": ["sch", "ung", "ein", "zu"], "cc": ["ção", "qui", "vel", "nha"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12))
    langs = [lang for lang in syllables for _ in range(20)]
    learned = language.learn_languages(table(spark, [*map(make, langs), None], [*langs, None]))
    texts = [*map(make, langs), *ODD[:3], "123 !"]
    got = language.detect_language(table(spark, texts), learned).collect()
    assert [r.lang_pred for r in got] == [*langs, *["und"] * 4]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.detect_language(table(spark, texts), {}).collect()} == {"und"}


def test_mix_follows_targets(spark):
    rng = random.Random(2)
    sources = [rng.choice(["a", "a", "a", "a", "b", "c", None]) for _ in range(400)]
    texts = [" ".join(words(rng, rng.randrange(0, 80))) if rng.random() < 0.95 else None for _ in sources]
    rows = mixing.mix_sources(table(spark, texts, sources=sources), shard_docs=50).collect()
    assert len(rows) == 400 and all(0 <= r.taken <= 3 * r.size for r in rows)
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in size)
    # shares by weight, with the excess of sources at their limit shared again
    weight, want, rest = {"a": 1, "b": 2, "c": 3, None: 1}, {}, float(sum(size.values()))
    left = set(size)
    while left:
        level = rest / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * level > 3 * size[s]}
        want |= {s: 3 * size[s] if full else weight[s] * level for s in full or left}
        rest -= sum(want[s] for s in full or left)
        left -= full or left
    assert target == pytest.approx(want)


def test_bpe_is_exact_and_reversible(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.RANK_FILE)
    if not os.path.exists(path):
        pytest.skip("no rank file")
    with open(path, "rb") as file:
        ranks = bpe.Transducer(file.read()).ranks
    known = tiktoken.Encoding("test", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = [*ODD, "it's 'twas ''s I'll", "a  b\n\n c \n", "<|endoftext|>"]
    texts += ["".join(rng.choices("abehtinsr'' \n.,1é漢🎉\x1c", k=rng.randrange(60))) for _ in range(500)]
    got = bpe.encode_texts(table(spark, texts), path, decode=True).collect()
    for text, row in zip(texts, got):
        ids = [int.from_bytes(row.token_ids[k:k + 4], "little") for k in range(0, len(row.token_ids), 4)]
        assert ids == known.encode_ordinary(text or "")
        assert row.decoded == (text or "")


def test_repeated_passages_go_and_first_copies_stay(spark):
    rng = random.Random(5)
    line = lambda n: " ".join(words(rng, n))
    passages = [[line(60)], [line(20), line(20), "", line(15)], [line(5)]]
    texts = list(ODD)
    for k in range(30):
        body = [line(rng.randrange(5, 30)) for _ in range(4)]
        texts.append("\n".join([*body[:2], *passages[k % 3], *body[2:]]))
    rows = line_dedup.drop_repeated_lines(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    copies = Counter()
    for r in rows:
        before = (texts[r.doc_id] or "").split("\n")
        left = [x for k, x in enumerate(before) if k not in r.removed_lines]
        assert r.text == ("\n".join(left) if texts[r.doc_id] is not None else None)
        copies.update(set(left))
        assert all(any(before[k] in p for p in passages[:2]) for k in r.removed_lines)
    assert copies[passages[0][0]] == 1
    assert min(copies[x] for x in passages[1] if x) == 1 and copies[passages[2][0]] == 10


def test_each_repeated_window_meets_its_own_first_copy(spark):
    rng = random.Random(8)
    line = lambda n: " ".join(words(rng, n, 10**9))
    # a common line alone at first, then within longer runs that repeat too
    texts = []
    for _ in range(8):
        before, common, after = line(20), line(30), line(20)
        texts += ["\n".join([line(9), common, line(9)]),
                  *("\n".join([line(9), before, common, after, line(9)]) for _ in range(2))]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    seen = set()
    for k, text in enumerate(texts):
        w = text.split()
        windows = [tuple(w[a:a + 50]) for a in range(len(w) - 49)]
        gone = {a + j for a, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        assert rows[k].text.split() == [x for j, x in enumerate(w) if j not in gone]
    assert all(rows[k].removed_lines == [1, 2, 3] for k in range(2, 24, 3))


def test_passages_inside_lines_go(spark):
    rng = random.Random(9)
    line = lambda n: " ".join(words(rng, n, 10**9))
    first, second = line(31), line(29)
    texts = [f"{line(7)} {first} {second} {line(7)}", f"b c {first}\n{second.replace(' ', '  ')} d é",
             " ".join(first.split() + second.split()[:18])]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert [rows[k].text for k in range(3)] == [texts[0], "b c \nd é", texts[2]]
    assert rows[1].removed_lines == []


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [*ODD, *(" ".join(words(rng, 60, 9)) for _ in range(5)), *("a b c d e f g h " * k for k in range(5)),
             *(" ".join(words(rng, 100, 300)) for _ in range(20)), *("\n".join(words(rng, 40, 5)) for _ in range(5))]
    docs = table(spark, texts)
    trusted = docs.filter("doc_id between 20 and 39").select("doc_id")
    for r in quality.judge_quality(docs, trusted).collect():
        text = texts[r.doc_id] or ""
        w, windows = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for k in range(len(w) - 7):
            windows[tuple(w[k:k + 8])].append(k)
        covered = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(docs, trusted.limit(0)).filter("kept <> (NOT base_failed)").count() == 0


def test_personal_data_and_the_name_that_reveals_it(spark):
    # names, addresses and numbers are made up for the test
    rng = random.Random(7)
    plain = lambda n: " ".join("".join(rng.choices("abcdefgh", k=2)) for _ in range(n))
    texts = [f"{plain(8)} Quillfeather {plain(2)} q.f@mail.example.com {plain(4)}" for _ in range(6)]
    texts += [plain(60) for _ in range(20)]
    texts += [*ODD, "1.2.3.4.5.6.7.8 999.1.1.1 +1 (657) 555-6053", "4026 5375 3156 2331 4539578763621486 é a@b.c d@e.f", "@" * 1000]
    rows = personal_data.find_personal_data(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in rows}
    assert all(found[k] == [("email", "q.f@mail.example.com"), ("remove", "Quillfeather")] for k in range(6))
    assert not any(found[k] for k in range(6, 26))
    at = len(texts) - 3
    assert found[at] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (657) 555-6053")]
    assert [x for x in found[at + 1] if x[0] == "email"] == [("email", "a@b.c"), ("email", "d@e.f")]


def test_names_in_signatures_and_fixed_phrases_are_found(spark):
    # names and addresses are made up for the test
    rng = random.Random(10)
    plain = lambda n: " ".join("".join(rng.choices("abcdefgh", k=2)) for _ in range(n))
    texts = [f"{plain(30)}\n{plain(5)}\nQuillfeather\n{'-' * 200}\n12 +1 (657) 555-6053\nq.f@mail.example.com" for _ in range(4)]
    texts += [f"{plain(30)} ed Marrowby at m.b@mail.example.com {plain(30)}" for _ in range(4)]
    # one text held many times tells no more than once
    texts += [f"{plain(9)} Onceonly o.o@mail.example.com"] * 5 + [plain(60) for _ in range(30)]
    rows = personal_data.find_personal_data(table(spark, texts)).collect()
    found = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "remove"} for r in rows}
    assert [found[k] for k in range(8)] == [{"Quillfeather"}] * 4 + [{"Marrowby", "at"}] * 4
    assert not any(found[k] for k in range(8, len(texts)))


def test_words_beside_an_address_found_everywhere_stay(spark):
    # the address is made up for the test
    rng = random.Random(11)
    texts = [f"{' '.join(words(rng, 20))} Contact us at info@example.com today" for _ in range(60)]
    rows = personal_data.find_personal_data(table(spark, texts)).collect()
    assert {s.kind for r in rows for s in r.spans} == {"email"}


def test_base_spans_equal_plain_patterns(spark):
    # addresses and numbers are random, made up for the test
    rng = random.Random(14)
    texts = ["".join(rng.choices(["a", "b.", "@", "-", "1", "23", "456", ".", "+", " ", "(", "4539578763621486", "é", "\n", "10.0.0.1"], k=60))
             for _ in range(300)]
    luhn = lambda d: sum(int(x) if k % 2 == 0 else sum(divmod(2 * int(x), 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda x: re.sub("[^0-9]", "", x)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15)}
    for r in personal_data.find_personal_data(table(spark, texts)).collect():
        expected = [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, texts[r.doc_id]) if good(m[0])]
        assert [tuple(s) for s in r.spans if s.kind in kinds] == expected


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicate_groups, mixing.mix_sources, line_dedup.drop_repeated_lines,
    personal_data.find_personal_data, lambda docs: quality.judge_quality(docs, docs.select("doc_id")),
    lambda docs: language.detect_language(docs, language.learn_languages(docs))])
def test_empty_table_gives_no_rows(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
