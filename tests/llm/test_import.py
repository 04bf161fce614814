"""The jobs can be imported before a session exists."""

import subprocess
import sys
from pathlib import Path


def test_pipeline_imports_without_a_session():
    root = Path(__file__).resolve().parents[2]
    subprocess.run([sys.executable, "-c", "import corpus_pipeline"], cwd=root, check=True, timeout=60)
