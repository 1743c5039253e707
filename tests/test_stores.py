"""JDBC stores on an in-process Derby memory database (no server involved)."""

import uuid

import pytest

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_command_line_arguments():
    from adpulse.streaming.__main__ import parse_args

    args = parse_args(["--brokers", "b:9092", "--topic-in", "in", "--topic-out", "out", "--pg-host", "h",
                       "--pg-db", "d", "--pg-user", "u", "--checkpoint", "/shared/ck", "--trigger", "30 seconds"])
    assert args.max_records_per_batch == 200_000 and args.trigger == "30 seconds" and not args.as_written
