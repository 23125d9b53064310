"""deskpulse: customer-support analytics on Spark DataFrames.

Pairs customer messages with brand replies, tags each exchange with
sentiment, issue type and resolution, and recommends the next contact for
customers with an open issue, by rule or by a trained model.  Also holds
the table work behind such models: text cleaning, class balancing,
reproducible splits, TF-IDF features, training and evaluation reports.
"""

__version__ = "0.1.0"
