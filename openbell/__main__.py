"""Run one job over a folder of landed tables and write its result.

    spark-submit --py-files openbell.zip openbell/__main__.py <job> <base_dir> <out_path> [name=value ...]
    python -m openbell signals_mean_model /data/landed /data/out/signals

Parameters are passed to the job as keyword arguments: true or false, integers
and comma-separated lists where the job expects them, strings elsewhere.  The result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from openbell.plans import broker, forecasting, ingest, prices, trading
from openbell.session import build_session

MODULES = (ingest, prices, forecasting, trading, broker)


def jobs() -> dict:
    """Every job of ``(spark, base_dir, ...)`` in the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]):
                found[name] = fn
    return found


def _coerce(fn, params: dict) -> dict:
    sig = inspect.signature(fn).parameters
    out = {}
    for key, value in params.items():
        default = sig[key].default if key in sig else None
        if isinstance(default, bool):
            if value.lower() not in ("true", "false"):
                raise ValueError(f"{key} is true or false, not {value}")
            out[key] = value.lower() == "true"
        elif isinstance(default, int):
            out[key] = int(value)
        elif key == "companies":
            out[key] = value.split(",")
        else:
            out[key] = value
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="openbell", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("base_dir")
    parser.add_argument("out_path")
    parser.add_argument("params", nargs="*", help="name=value")
    args = parser.parse_args(argv)
    fn = jobs()[args.job]
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session(app_name=f"openbell-{args.job}")
    fn(spark, args.base_dir, **_coerce(fn, params)).write.mode("errorifexists").parquet(
        args.out_path)


if __name__ == "__main__":
    main()
