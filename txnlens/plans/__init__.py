"""Data cleaning plans: validated steps, per-step row counts, and recorded sessions."""
