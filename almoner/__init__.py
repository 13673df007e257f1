"""almoner: fundraising and programme analytics for charities, on Apache Spark.

Raw gift, payment, CRM, project, campaign, volunteer, shift and beneficiary
tables are cleaned into silver, aggregated into gold marts and dashboard
datasets, loaded into a star schema, audited for data quality and used to
train and score donor models. Every operator is a DataFrame -> DataFrame
function; jobs in :mod:`almoner.plans` and :mod:`almoner.streaming` wire them
to storage.
"""

__version__ = "0.1.0"
