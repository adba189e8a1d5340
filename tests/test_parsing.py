"""Line rules: split at every comma, trim control characters and spaces, strict 64-bit timestamp."""

from helpers import messages

from metercraft.operators import parse as OP

# Made-up lines covering each accept and reject rule.
EDGE_LINES = [
    ("e1,A,wf,u,s,c,1467367200000,x", "parsed"),
    ("e2,A,wf,u,s,c,1467367200000", "parsed"),
    (" e3 ,\tA , wf,u,s,c, 1467367200000\r", "parsed"),
    ("e4,A,wf,u,s,c,+5,x,y,z", "parsed"),
    ("e5,A,,u,,c,-1", "parsed"),
    ("e6,A,wf,u,s,c", "too_few_fields"),
    ("e7,A,wf,u,s,c,", "bad_timestamp"),
    ("e8,A,wf,u,s,c,,x", "bad_timestamp"),
    ("e9,A,wf,u,s,c,1.5", "bad_timestamp"),
    ("e10,A,wf,u,s,c,9223372036854775808", "bad_timestamp"),
    ('e11,"A,B",wf,u,s,c,5', "bad_timestamp"),
    ('"e12",A,wf,u,s,c,5', "parsed"),
    ("", "too_few_fields"),
    ("e14,A,wf,u,s,c,9223372036854775807", "parsed"),
    ("e15,A,wf,u,s,c,1e3", "bad_timestamp"),
    ("e16,A,wf,u,s,c,١٢", "bad_timestamp"),
    ("e17,A,wf,u,s,c,12ab", "bad_timestamp"),
    ("e18,A,wf,u,s,c,007", "parsed"),
]


def test_edge_lines(spark):
    df = messages(spark, [line for line, _ in EDGE_LINES])
    parsed = {r.message_id: r for r in OP.parse_events(df).collect()}
    rejected = {r.message_id: r.reason for r in OP.reject_lines(df).collect()}
    for i, (line, outcome) in enumerate(EDGE_LINES, start=1):
        if outcome == "parsed":
            assert i in parsed and i not in rejected, line
        else:
            assert rejected.get(i) == outcome and i not in parsed, line
    assert parsed[3].id == "e3" and parsed[3].event_name == "A" and parsed[3].timestamp_ms == 1467367200000
    assert parsed[4].timestamp_ms == 5
    assert parsed[5].workflow_name == "" and parsed[5].subscription_id == ""
    assert parsed[12].id == '"e12"'
    assert parsed[18].timestamp_ms == 7


def test_parsed_plus_rejected_equals_messages(spark):
    df = messages(spark, [line for line, _ in EDGE_LINES] * 2)
    counts = OP.parse_error_count(df).first()
    assert counts.parse_errors + counts.parsed == counts.total_messages == 2 * len(EDGE_LINES)


def test_copies_count_once(spark):
    df = messages(spark, ["a,A,wf,u,s,c,5", "b,A,wf,u,s,c"])
    doubled = df.unionByName(df)
    assert OP.parse_events(doubled).count() == 1
    assert OP.reject_lines(doubled).count() == 1


def test_trim_keeps_other_white_space(spark):
    df = messages(spark, [" x ,A,wf,u,s,c,5"])
    assert OP.parse_events(df).first().id == " x "
