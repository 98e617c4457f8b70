import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "fundlake", *args], capture_output=True, text=True, env=env,
                          timeout=600)


def test_list_names_every_job():
    from fundlake.plans.jobs import JOBS

    out = _run("list")
    assert out.returncode == 0
    listed = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_run_writes_parquet(data_dir):
    out_dir = tempfile.mkdtemp(prefix="fundlake-test-") + "/result"
    done = _run("run", "funds_per_house", f"{data_dir}/sf0.001", "--out", out_dir, "--master", "local[2]")
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out_dir))


def test_profile_shows_every_dataset(data_dir):
    done = _run("profile", f"{data_dir}/sf0.001", "--master", "local[2]")
    assert done.returncode == 0, done.stderr[-2000:]
    for name in ("fund_master", "nav_history", "investor_transactions", "benchmark_indices"):
        assert f"== {name}" in done.stdout
    assert "column_name" in done.stdout and "line_no" in done.stdout
