"""Input tables, output directories and the file formats that the jobs read and write."""
