"""Jobs: each function takes (spark, data_dir), reads the landing-zone tables
from that folder and returns its result as a DataFrame."""
