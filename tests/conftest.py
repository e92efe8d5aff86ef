"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from censuskit.session import local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="censuskit-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="censuskit-test-")
        session.sparkContext.setCheckpointDir(path)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="censuskit-case-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def rows_equal(left, right, ordered: bool = False, rel: float = 1e-9):
    """Compares two lists of row tuples; floats within a relative tolerance."""
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    a = [tuple(r) for r in left]
    b = [tuple(r) for r in right]
    if not ordered:
        a = sorted(a, key=lambda r: _key(tuple(_norm(x) for x in r)))
        b = sorted(b, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, rb)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            elif isinstance(x, (list, tuple)) or isinstance(y, (list, tuple)):
                assert list(x) == list(y), (ra, rb)
            else:
                if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                    x = x.replace(tzinfo=None)
                if hasattr(y, "tzinfo") and getattr(y, "tzinfo", None) is not None:
                    y = y.replace(tzinfo=None)
                assert x == y, (ra, rb)
