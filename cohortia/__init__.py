"""cohortia: audience segmentation and topic analytics as Spark DataFrame jobs.

Browsing actions joined to page keywords become one keyword document per user; documents become
term vectors; CVB0 topic models are learned from them; topics are matched to an advertiser segment
catalogue through a word taxonomy; and a versioned profile store keeps each user's action count,
topic mixture and segment.
"""
