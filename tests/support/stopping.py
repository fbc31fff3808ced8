"""Fault injection helpers for testing that jobs can be restarted from any point."""

import itertools
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import TaskContext

from hourcast.sources import files


@contextmanager
def stopped_at(name, occurrence=1, after=False):
    """Inject a failure when committing a file whose path contains ``name``, and expect the block to raise.

    The failure occurs just before matching write number ``occurrence``, or just after it if ``after`` is true.
    """
    match_counter = itertools.count(1)
    write_json = files.write_json

    def write_or_fail(spark, path, document):
        should_fail = name in path and next(match_counter) == occurrence
        if after or not should_fail:
            write_json(spark, path, document)
        if should_fail:
            raise RuntimeError("simulated stop")

    with mock.patch.object(files, "write_json", write_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def fail_first_task_attempt(df):
    """Wrap ``df`` so that the first attempt of every task fails after emitting its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)
