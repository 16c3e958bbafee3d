"""Entry point for ``python -m daybrief.llm``, which exposes the corpus jobs through the library's CLI."""

import sys

from daybrief.cli import main
from daybrief.llm import jobs

JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.toxic_documents,
    jobs.secret_spans,
    jobs.fluency_scores,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.benchmark_overlaps,
    jobs.byte_tokens,
    jobs.stored_tokens,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
