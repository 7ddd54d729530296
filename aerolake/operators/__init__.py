"""Row-level cleaning, marts, reports and data-quality operators."""
