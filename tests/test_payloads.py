"""Payloads are read strictly: each is either hits or set aside, never both or neither."""

from __future__ import annotations

import datetime as dt

from manchete import schemas
from manchete.sources import payloads

D = dt.date(2024, 7, 10)

# Payloads made up for the test, each with its hits (rank, title) or the reason it is set aside.
CASES = [
    ('[{"title":"a"}]', [(1, "a")]),
    (' \n[ {"title":"a"} , {"title":"b"} ] ', [(1, "a"), (2, "b")]),
    ("[]", []),
    ("[{'title':'single'}]", "invalid_json"),
    ('[{"title":"a"}] trailing', "invalid_json"),
    ("[]] [", "invalid_json"),
    ("[]} x", "invalid_json"),
    ('[{"title":"cut', "invalid_json"),
    ("", "invalid_json"),
    ("1, 2", "invalid_json"),
    ('{"results":[{"title":"a"}]}', "not_array"),
    ('"[]"', "not_array"),
    ("null", "not_array"),
    (None, "null_payload"),
    ('["{\\"title\\":\\"text\\"}", null, 3, [], {"title":"last"}]', [(5, "last")]),
    ('[{"title":1.10},{"title":{"a": 1e2}},{"title":null},{"Title":"x"},{}]',
     [(1, "1.10"), (2, '{"a":1e2}'), (3, None), (4, None), (5, None)]),
    ('[{"title":1e3,"x":-5}, {"title" : 12345678901234567890.123}, {"title":"1.0 \\"2.50\\", 3"}, {"title":[-0.10,true]}]',
     [(1, "1e3"), (2, "12345678901234567890.123"), (3, '1.0 "2.50", 3'), (4, "[-0.10,true]")]),
    ('[{"title":" \\u00e3 \\n"}]', [(1, " ã \n")]),
]


def test_each_payload_is_read_or_set_aside(spark):
    at = dt.datetime(2024, 7, 10, 9)
    responses = spark.createDataFrame(
        [(i, "TK01", D, at, "pt", "BR", 200, text) for i, (text, _) in enumerate(CASES)],
        schemas.SEARCH_RESPONSES,
    )
    hits = {}
    for r in payloads.records_to_table(responses).collect():
        hits.setdefault(r.response_id, []).append((r.hit_rank, r.title))
    reasons = {r.response_id: r.reason for r in payloads.quarantine(responses).collect()}
    got = [reasons[i] if i in reasons else sorted(hits.get(i, [])) for i in range(len(CASES))]
    assert got == [expected for _, expected in CASES]
    assert not hits.keys() & reasons.keys()
