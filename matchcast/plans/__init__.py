"""The batch jobs: ingest, crawl, features, serving and audits."""
