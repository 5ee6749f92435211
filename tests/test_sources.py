"""Raw text sources: headerless CSV, plain or gzip, with malformed rows."""

from __future__ import annotations

import gzip
import os

from redscope.operators import quality
from redscope.sources import tables

# Made-up log lines for the test: time, users, computers, auth type, logon type, orientation, outcome.
GOOD = "1,U1@DOM1,U1@DOM1,C1,C2,Kerberos,Network,LogOn,Success"
EMPTY_FIELD = "2,U2@DOM1,,C1,C2,Kerberos,Network,LogOn,Success"
SHORT = "3,U3@DOM1,U3@DOM1,C1,C2,Kerberos,Network,LogOn"
LONG = "4,U4@DOM1,U4@DOM1,C1,C2,Kerberos,Network,LogOn,Success,extra"


def _write(path: str, lines: list[str]) -> None:
    data = ("\n".join(lines) + "\n").encode()
    if path.endswith(".gz"):
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def test_auth_text_keeps_every_row_and_only_well_formed_rows_pass_the_gate(spark, scratch):
    for name in ("auth.txt", "auth.txt.gz"):
        path = os.path.join(scratch, name)
        _write(path, [GOOD, EMPTY_FIELD, SHORT, LONG])
        raw = tables.read_auth_text(spark, path)
        assert raw.columns == list(tables.AUTH_RAW.fieldNames())
        assert raw.count() == 4
        accepted = quality.accepted_auth(raw).collect()
        assert [r["time"] for r in accepted] == ["1"]
        assert accepted[0]["success"] == "Success"


def test_redteam_text_reads_four_text_keys(spark, scratch):
    path = os.path.join(scratch, "redteam.txt")
    # Made-up red-team key lines for the test.
    _write(path, ["10,ann@LAB,desk1,server1", "20,bob@LAB,desk2,server2", "bad,row"])
    keys = tables.read_redteam_text(spark, path).collect()
    assert len(keys) == 3
    assert keys[0]["time"] == "10" and keys[0]["destination_computer"] == "server1"
    assert all(v is None for v in keys[2].asDict().values())
