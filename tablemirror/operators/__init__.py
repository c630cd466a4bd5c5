"""DataFrame -> DataFrame building blocks, composed into jobs by :mod:`tablemirror.plans`."""
