"""Analytic operators, one module per business area.

* ``conform``     - facts and dimensions, calendars, identities, the spine.
* ``quality``     - data-quality checks and control totals.
* ``features``    - member x week features.
* ``profiles``    - category profiles and exclusion inheritance.
* ``offers``      - offer catalog, affinities, candidates and eligibility.
* ``strategies``  - slot ranking strategies and their composition.
* ``experiments`` - predicates, segments, samples and cell assignment.
* ``layout``      - layout fitting, quotas, mail files, measurement tables.
* ``audit``       - campaign audit summaries and checks.
* ``recommend``   - category recommender, business rules and metrics.
* ``propensity``  - visit and spend propensity models.
"""
