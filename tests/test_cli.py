"""The command-line runner lists jobs and runs one over a folder."""

import contextlib
import io
import os
import tempfile
from waybill.__main__ import job_names, main


def test_list_names_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
    names = out.getvalue().split()
    assert names == job_names() and "location_invoice" in names and "payment_submission" in names
