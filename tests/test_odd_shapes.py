"""Shapes and files that can't be published or joined as they are."""

from __future__ import annotations

import json
import os
import struct
import subprocess
import sys
from pathlib import Path

import pytest
from urbanflow.sources import readers


def test_building_files_without_the_key_are_refused(spark, workdir):
    path = f"{workdir}/houses.geojson"
    feature = {"type": "Feature", "geometry": {"type": "Point", "coordinates": [10, 43]}, "properties": {"HEIGHT": 3}}
    Path(path).write_text(json.dumps({"type": "FeatureCollection", "features": [feature]}), encoding="utf-8")
    with pytest.raises(ValueError, match="PK"):
        readers.scan_spatial(spark, path)


def test_distances_are_computed_where_the_package_is_not_installed(workdir):
    """Workers get neither the package's folder nor the working folder that holds it."""
    root = Path(__file__).resolve().parents[1]
    code = f"""
import sys
sys.path.insert(0, {str(root)!r})
from urbanflow.session import build_session
from urbanflow.plans import geometry
spark = build_session("local[2]", shuffle_partitions=2)
assert geometry.nearest_roads(spark, {os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")!r}).count() > 0
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=workdir, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
