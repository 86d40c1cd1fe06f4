import os

# The NumPy reference checks solve many tiny systems, where threading overhead outweighs any speedup.
os.environ.setdefault("OMP_NUM_THREADS", "1")
