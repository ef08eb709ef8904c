"""Tests for the cache reservations that limit concurrent model fits to executor capacity."""

from __future__ import annotations

import time

import pytest

from foldcast.core import cache_room


def test_failed_fit_releases_cache_reservation(spark):
    with pytest.raises(ZeroDivisionError), cache_room.cache_room(spark, 10**15):
        raise ZeroDivisionError
    assert not cache_room._reserved_bytes
