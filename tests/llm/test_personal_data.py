"""Fixed patterns against plain regular expressions; learned spans on made-up secrets. All personal data here is made up."""

import random
import re

from tillhouse.llm import personal_data as P


def plain(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(s))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    return sorted(((k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])), key=lambda s: (s[1], list(rules).index(s[0])))


def test_fixed_kinds_equal_plain_patterns():
    draw = random.Random(4)
    pieces = ["a", "b.c", "@", "@x.org", ".", "1", "25", "256", "4111 1111 1111 1111", "+1 (212) 555-0100", "+", "-", " ", "  ", "\n", "é", "10.0.0.7", "%", "0004"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        assert P.fixed_spans(text) == plain(text), text


def test_long_runs_stay_fast():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 50_000, "1." * 50_000, "+1" * 50_000, "x=1:" * 30_000):
        P.spans(text, frozenset())


def test_secrets_are_learned_and_ordinary_numbers_stay(spark, documents):
    draw = random.Random(1)
    secrets = ["".join(draw.choices("0123456789abcdef", k=18)) for _ in range(60)]
    texts = [f"log in with password={s} today, page {i}" for i, s in enumerate(secrets)]
    texts += [f"in {1900 + i} about {i * 7} of version {i}.0.1 cost $12.50, see page {i + 100}" for i in range(200)] + [None, "", "plain"]
    docs = documents(*texts)
    private = P.fit(docs)
    found = {r.doc_id: [texts[r.doc_id - 1][s.start : s.end] for s in r.personal_data] for r in P.find(docs, private).collect()}
    assert [found[i + 1] for i in range(60)] == [[s] for s in secrets]
    assert not any(found[i] for i in range(61, len(texts) + 1))
    masked = {r.doc_id: r.text for r in P.mask(docs, private).collect()}
    assert masked[1] == "log in with password=<secret> today, page 0"
    assert masked[len(texts) - 2] is None
    assert P.mask(documents("x").limit(0), P.fit(documents("x").limit(0))).count() == 0
