"""Properties checked on generated lines against a plain-Python restatement of the rules."""

import re

from helpers import messages
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metercraft.operators import parse as OP

TRIM = "".join(chr(c) for c in range(0x21))
STRICT = re.compile(r"[+-]?[0-9]+")


def expected(line: str):
    """The outcome of one line: ('parsed', fields, timestamp) or ('rejected', reason)."""
    pieces = line.split(",")
    if len(pieces) < 7:
        return ("rejected", "too_few_fields")
    fields = [p.strip(TRIM) for p in pieces[:7]]
    ts = fields[6]
    if not (STRICT.fullmatch(ts) and ts.isascii()) or not (-(2**63) <= int(ts) < 2**63):
        return ("rejected", "bad_timestamp")
    return ("parsed", tuple(fields[:6]), int(ts))


field = st.text(alphabet=st.sampled_from(list("ab ,\t\r+-01259xé") + ["\x00", " "]), max_size=6)
timestamp = st.one_of(
    st.integers(min_value=-(2**63), max_value=2**63 - 1).map(str),
    st.integers(min_value=2**63, max_value=2**64).map(str),
    st.sampled_from(["", "+5", "007", "1.5", "1e3", " 12 ", "\t-3\r", "١٢", "12ab"]),
)
line = st.one_of(
    st.lists(field, min_size=0, max_size=9).map(",".join),
    st.tuples(st.lists(field, min_size=6, max_size=6), timestamp, st.lists(field, max_size=2)).map(
        lambda t: ",".join([*t[0], t[1], *t[2]])
    ),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=25))
def test_parse_matches_plain_python(spark, lines):
    df = messages(spark, lines)
    parsed = {r.message_id: r for r in OP.parse_events(df).collect()}
    rejected = {r.message_id: r.reason for r in OP.reject_lines(df).collect()}
    assert len(parsed) + len(rejected) == len(lines)
    for i, text in enumerate(lines, start=1):
        outcome = expected(text)
        if outcome[0] == "parsed":
            row = parsed[i]
            got = (row.id, row.event_name, row.workflow_name, row.user_name, row.subscription_id, row.correlation_id)
            assert got == outcome[1] and row.timestamp_ms == outcome[2], text
        else:
            assert rejected[i] == outcome[1], text
