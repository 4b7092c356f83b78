"""Reports on addresses, activity and payment patterns.

Parameters named ``transfers`` take staged transfers; ``raw_transfers`` take landing table rows.
"""
