"""Runs one of the corpus reports: ``python -m weekboard.llm --help``."""

from weekboard.cli import main
from weekboard.llm import queries

REPORTS = (
    queries.hilbert_sharding,
    queries.ftrl_quality,
    queries.seekable_warc,
    queries.secret_ledger_scan,
    queries.trigram_scores,
    queries.cost_balanced_packing,
    queries.benchmark_overlap,
    queries.minhash_jaccard_join,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
