"""Valid values become other valid values of their kind, and no two meet.  All values are made up."""

import ipaddress
import random
import re

from tillroll.llm import pseudonyms

RANDOM = random.Random(7)


def _digits(n):
    return "".join(RANDOM.choice("0123456789") for _ in range(n))


def _social():
    return f"{RANDOM.choice([n for n in range(1, 900) if n != 666]):03d}-{RANDOM.randint(1, 99):02d}-{RANDOM.randint(1, 9999):04d}"


def _iban_number(text):
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4]))


def _iban():
    country, account = RANDOM.choice([("DE", _digits(18)), ("GB", "WEST" + _digits(14)), ("BE", _digits(12))])
    plain = f"{country}{98 - _iban_number(country + '00' + account) % 97:02d}{account}"
    return RANDOM.choice([plain, " ".join(re.findall(".{1,4}", plain))])


def _valid_iban(text):
    return re.fullmatch(pseudonyms.IBAN.replace(r"\p{L}\p{N}", "A-Za-z0-9"), text) and _iban_number(text) % 97 == 1


def _ipv6():
    groups = ["2001", "db8"] + [f"{RANDOM.randrange(65536):x}" for _ in range(RANDOM.choice([2, 6]))]
    return ":".join(groups) if len(groups) == 8 else "::".join((":".join(groups[:3]), groups[3]))


KINDS = {
    "social": (_social, lambda v: re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", v)),
    "iban": (_iban, _valid_iban),
    "ipv6": (_ipv6, ipaddress.IPv6Address),
    "phone": (lambda: f"{RANDOM.randint(2, 9)}{_digits(2)}{RANDOM.randint(2, 9)}{_digits(6)}", lambda v: re.fullmatch(r"[2-9]\d\d[2-9]\d{6}", v)),
    "french phone": (lambda: f"0{RANDOM.randint(1, 9)} " + " ".join(_digits(2) for _ in range(4)), lambda v: re.fullmatch(r"0[1-9]( \d\d){4}", v)),
    "access key": (lambda: "AKIA" + "".join(RANDOM.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)), lambda v: re.fullmatch("AKIA[A-Z2-7]{16}", v)),
}


def test_valid_values_become_valid_values_and_none_meet(spark):
    values = {kind: sorted({make() for _ in range(400)}) for kind, (make, _) in KINDS.items()}
    rows = [(kind, v, f"It is {v}.") for kind, all_values in values.items() for v in all_values]
    docs = spark.createDataFrame(rows, "found string, value string, text string")
    got = pseudonyms.with_pseudonyms(docs, "a key", count="n").collect()
    for kind, (_, valid) in KINDS.items():
        new = [r["text"][6:-1] for r in got if r["found"] == kind]
        assert all(valid(v) for v in new), kind
        assert len(set(new)) == len(values[kind]), kind
        assert sum(r["n"] for r in got if r["found"] == kind) >= len(new) - 1, kind


def test_invalid_values_stay_and_notations_of_an_address_are_linked(spark):
    stay = ["666-12-3456", "DE00370400440532013000", "2001:db8:1:2:3:4:5::6:7", "12:30:45", "std::dec"]
    texts = stay + ["2001:db8::1", "2001:0DB8:0:0:0:0:0:1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    new = [r["text"] for r in pseudonyms.with_pseudonyms(rows, "a key").orderBy("id").collect()]
    assert new[:len(stay)] == stay
    assert new[-1] == new[-2] != texts[-2]


def test_a_session_without_a_key_gets_a_random_one(spark):
    setting = "spark.tillroll.pseudonym.key"
    before = spark.conf.get(setting, None)
    spark.conf.unset(setting)
    try:
        first = pseudonyms.secret_key(spark)
        assert pseudonyms.secret_key(spark) == first
        spark.conf.unset(setting)
        assert pseudonyms.secret_key(spark) != first
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
