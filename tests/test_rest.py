"""What the REST source does when an API keeps refusing."""

import pytest

from strata.sources.rest import RestReader


def always_limited(config):
    return lambda url, headers, timeout: (429, None)


def _read(**options):
    settings = {"seeds": '[{"seed": "a", "url": "http://api.example/a"}]', "retry_pause": "0", "max_retries": "2"}
    reader = RestReader(settings | {"transport": f"{__name__}:always_limited"} | options)
    return [row for part in reader.partitions() for row in reader.read(part)]


def test_used_up_retries_fail_the_read():
    with pytest.raises(RuntimeError, match="status 429"):
        _read()


def test_partial_chains_are_kept_on_request():
    assert [row[3] for row in _read(on_error="partial")] == [429] * 3
