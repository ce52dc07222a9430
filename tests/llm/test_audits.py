"""Personal data, fill-in-middle texts and source divergence against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwise.llm import fill_in_middle, personal_data, source_divergence

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def digits(match):
    return re.sub("[^0-9]", "", match)


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


PLAIN_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def test_fixed_patterns_find_what_plain_ones_find(spark):
    rng = random.Random(4)  # all data here is made up
    parts = ["é ", "a.b@c", "@", "x@y.zz", ".", "_q@r-s.t.", "1.2.3.4", ".5.256", "4539 5787-6362 1486", "+1 (202) 555-0147", "+", " ", "-", "007", "12", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    rows = personal_data.find_personal_data(docs_of(spark, texts)).collect()
    wrong = []
    for row in rows:
        found = sorted((m.start(), k, m.end(), m.group()) for k, (pattern, holds) in enumerate(PLAIN_PATTERNS.values())
                       for m in re.finditer(pattern, row.text) if holds(m.group()))
        if found != [(s.start, s.kind_no, s.end, s.value) for s in row.spans if s.kind != "term"]:
            wrong.append(row.text)
    assert len(rows) == len(texts) and wrong == []


def test_words_that_give_an_entity_away_are_found_and_generalised(spark):
    filler = lambda k: " ".join(f"common{j}" for j in range(k % 7, k % 7 + 12))
    texts = [filler(k) for k in range(200)]
    # a made-up person whose name, badge number and nickname stand by the same address in texts of their own
    texts += [f"{filler(k)} Wilhelmina badge 99812 alias quickfox mails w@example.com {filler(k + 1)}" for k in range(5)]
    texts += ["Once only Ottokar mails o@example.com"] + ["Copied Kunigunde mails k@example.com"] * 9
    found = personal_data.find_personal_data(docs_of(spark, texts))
    rows = found.withColumn("clean", personal_data.sanitise(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    terms = {s.value for r in rows[200:205] for s in r.spans if s.kind == "term"}
    assert {"Wilhelmina", "99812", "quickfox"} <= terms and not any(t.startswith("common") for t in terms)
    assert "<name>" in rows[200].clean and "<number>" in rows[200].clean and "<email>" in rows[200].clean
    assert not re.search("Wilhelmina|99812|quickfox|w@example", rows[200].clean)
    assert all([s.kind for s in r.spans] == ["email"] for r in rows[205:]) and all(r.spans == [] for r in rows[:200])
    assert rows[205].clean == "Once only Ottokar mails <email>"


def test_rearranged_texts_match_a_plain_version_and_come_back(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "é", "日本", " ", "\n", "\t", "<P>", "<", "P>", "word"], weights=[9, 9, 9, 9, 3, 3, 1, 1, 1, 9], k=rng.randrange(25)))
             for _ in range(2000)]
    rows = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs_of(spark, texts))).collect()
    forms = Counter()
    for row in rows:
        tokens = TOKEN.findall(row.text)
        drawn = hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        h = [int(drawn[8 * k:8 * k + 8], 16) for k in range(4)]
        low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
        expected = ("plain", row.text, None, None)
        if row.text and not re.search("<[PSM]>", row.text) and h[2] % 100 < 50:
            sizes = (len(prefix), len(middle))
            expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}", *sizes) if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}", *sizes)
        assert (row.form, row.output, row.prefix_chars, row.middle_chars) == expected
        assert row.restored == row.text and row.n_tokens == len(tokens)
        forms[row.form] += 1
    assert min(forms[f] for f in fill_in_middle.FORMS) > 100


def brute_force_audit(docs, least_texts):
    in_texts, times, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in TERM.findall(text or "")]
        in_texts[lang or ""].update(set(words))
        times[lang or "", source or ""].update(words)
        langs[lang or ""].update(words)
    rows, apart = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for lang, seen in in_texts.items():
        terms = [t for t, n in seen.items() if n >= least_texts]
        shares = lambda c, terms=terms: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[u] for u in terms) + 2 * len(terms)) for t in terms}
        groups, whole = {s: shares(c) for (a, s), c in times.items() if a == lang}, shares(langs[lang])
        for source, p in groups.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in terms), o) for o, q in groups.items() if o != source]
            telling = [(-apart(p[t], whole[t]), t) for t in terms if times[lang, source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", telling)):
                ordered = sorted(items, key=lambda i: (i[0], i[1].encode()))[:10 if part == "term" else None]
                rows |= {(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(ordered)}
    return rows


@pytest.mark.parametrize("bin_size", [32, 2])
def test_source_audit_matches_brute_force(spark, monkeypatch, bin_size):
    monkeypatch.setattr(source_divergence, "BIN", bin_size)
    rng = random.Random(9)
    words = [f"{a}{b}" for a in "abcdefghijÉß日" for b in "KLMNOPQRSTuvwxyz"] * 3 + [f"rare{'x' * k}" for k in range(40)]
    docs = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "ä", "", None]),
             " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(500)]
    docs += [("fr", "s1", "a b c"), ("fr", "s2", None), ("fr", 'q"\\', "!?"), *docs[:30]]
    table = spark.createDataFrame(docs, "lang string, source string, text string")
    rows = list(map(tuple, source_divergence.audit_sources(table).collect()))
    expected = brute_force_audit(docs, 10)
    assert set(rows) == expected and len(rows) == len(expected)


@pytest.mark.parametrize("operator", [
    personal_data.find_personal_data, lambda d: fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(d)),
], ids=["personal data", "fill in middle"])
def test_odd_and_empty_tables(spark, odd_docs, operator):
    assert len(operator(odd_docs).collect()) == odd_docs.count()
    assert operator(odd_docs.limit(0)).collect() == []
    clashing = odd_docs.withColumns({"_fixed": F.lit("own"), "terms": F.lit("own"), "text_key": F.lit(1), "_h1": F.lit("own")})
    assert operator(clashing).where("_fixed = 'own' AND terms = 'own' AND _h1 = 'own'").count() == odd_docs.count()


def test_source_audit_of_odd_and_empty_tables(spark, odd_docs):
    rows = source_divergence.audit_sources(odd_docs).collect()
    assert {(r.lang, r.source, r.part) for r in rows} >= {("en", "", "pair"), ("en", "s", "pair")}
    assert source_divergence.audit_sources(odd_docs.limit(0)).collect() == []
