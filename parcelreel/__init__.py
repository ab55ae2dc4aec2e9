"""parcelreel: marketplace shipping pricing and film-credit analytics on Spark.

Two independent domains share one package:

* shipping: validate nested marketplace orders, split them into one shipment
  per seller and price them under a configurable tariff;
* credits: curate four raw film/TV credit dumps into a catalog, answer
  solo-creator and co-star questions, and reconcile, sample and profile the
  data and the request log of the co-star lookup service.

Every job is a DataFrame plan; nothing is collected to the driver except
bounded scalars (counts, a single validated pair, a page total).
"""

__version__ = "0.1.0"
