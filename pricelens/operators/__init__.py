"""DataFrame transforms: HTML selection, extraction, crawl bookkeeping, cleaning, statistics."""
