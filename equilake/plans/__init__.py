"""Load planning: determine what is already stored and what to fetch next."""
