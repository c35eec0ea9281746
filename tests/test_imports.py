"""Every module imports without a running Spark session."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    code = (
        "import pkgutil, importlib, retailflow\n"
        "for m in pkgutil.walk_packages(retailflow.__path__, 'retailflow.'):\n"
        "    importlib.import_module(m.name)\n"
        "from pyspark import SparkContext\n"
        "assert SparkContext._active_spark_context is None\n"
        "print('ok')\n")
    out = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True,
                         timeout=120)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]
