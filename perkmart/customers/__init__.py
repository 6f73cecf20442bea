"""Customer analytics jobs: redemption behaviour, marketing consent and network analysis."""
